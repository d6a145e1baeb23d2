"""Secret spans against a plain scan in Python, and the linking of weak parts."""

import hashlib
import re

from starlayer.llm import secrets

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Every credential below is made up for the test.
ACCESS, KEY = "AKIA" + "Q" * 16, "abcdWXYZ01" * 4
TEXTS = [
    None, "", "nothing here", f'PassWord = "hunter22" é🙂 token:abc secret=abcdef token=secret:abcdefg',
    f"{ACCESS} AKIAshort {'0f' * 12} {'0f' * 11}", f"id {ACCESS}\nkey {KEY}\nhttps://store.example.com/x", f"key {KEY} alone, https://store.example.com/x",
    f"{ACCESS}{' ' * 400}{KEY}", "token=" * 3 + "x" * 50, "user: maria\npassword: s3cretpw\n", "api_key=0123456789abcdef0123456789abcdef",
]


def plain_spans(text):
    out = [("assign", m) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(((m.start(), k, m.end()) for k, m in out), key=lambda s: (s[0], ["assign", "access", "hex"].index(s[1])))


def frame(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, kind string")


def test_strong_spans_equal_a_plain_scan(spark, scratch):
    frame(spark).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in secrets.document_secrets(spark, scratch).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want = plain_spans(text or "")
        listed = ",".join(f"{k}:{s}:{e}" for s, k, e in want)
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), text
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == tuple(sum(k == x for _, k, _ in want) for x in ("assign", "access", "hex"))


def test_weak_parts_need_complements(spark):
    found = {(r.doc_id, r.kind) for r in secrets.find_secrets(frame(spark)).collect() if r.kind in secrets.WEAK}
    assert found == {(5, "key"), (5, "endpoint"), (9, "account")}


def test_masking_keeps_the_rest_of_the_text(spark):
    rows = {r.doc_id: r for r in secrets.mask_secrets(frame(spark)).collect()}
    assert len(rows) == len(TEXTS) and rows[0].text is None and rows[2].text == TEXTS[2] and rows[2].kind == "extra"
    assert rows[5].text == "id [secret]\nkey [secret]\n[secret]"
    assert rows[4].text == f"[secret] AKIAshort [secret] {'0f' * 11}"


def test_repeated_rows_and_null_ids_are_masked(spark, scratch):
    text = f"a {ACCESS} b {ACCESS} c"
    rows = [(1, text), (1, text), (None, text), (None, f"other {ACCESS}"), (1, f"x {ACCESS}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = sorted(r.text for r in secrets.mask_secrets(docs).collect())
    assert clean == ["a [secret] b [secret] c"] * 3 + ["other [secret]", "x [secret]"]
    docs.write.parquet(f"{scratch}/documents.parquet")
    assert sorted(r.n_access for r in secrets.document_secrets(spark, scratch).collect()) == [1, 1, 2, 2, 2]


def test_parts_behind_a_long_value_are_near_it(spark):
    texts = [f"token={'x.' * 500} user: maria", f"user: maria token={'x.' * 500}", f"token={'x.' * 500}{' ' * 301}user: maria"]
    found = {r.doc_id for r in secrets.find_secrets(frame(spark, texts)).collect() if r.kind == "account"}
    assert found == {0, 1}


def test_empty_table(spark):
    assert secrets.find_secrets(frame(spark).limit(0)).count() == 0
