"""Each corpus operator against a plain version, on small and odd tables made up for the tests."""

import hashlib
import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from starlayer.llm import chat, decontaminate, lattice, merkle, near_duplicates, quality, repeated_text, warc
from starlayer.llm.components import connected_components

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghiklmnoprstu", k=RANDOM.randint(2, 8))) for _ in range(800)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


def edited(text, edits):
    words = text.split()
    for _ in range(edits):
        words[RANDOM.randrange(len(words))] = RANDOM.choice(WORDS)
    return " ".join(words)


LONG, PASSAGE = prose(300), prose(90)
TEXTS = [None, "", " \n", "one", "One", "a b c d", LONG, LONG, LONG.upper(), *[edited(LONG, k % 9) for k in range(40)],
         *[f"{prose(60)} {PASSAGE} {prose(40)}" for _ in range(6)], "say it again " * 120, prose(5), *[prose(120) for _ in range(10)]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, node string")


def plain_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def plain_components(texts):
    sets, root = [plain_set(t) for t in texts], list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))}


def test_near_duplicates_equal_all_pairs(docs):
    rows = near_duplicates.near_duplicate_components(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_components(TEXTS)
    assert near_duplicates.near_duplicate_components(docs.limit(0)).count() == 0


def test_near_duplicates_around_the_threshold_in_small_blocks(spark, monkeypatch):
    """Copies with so many edits that some reach 80 % and some don't, with their tokens split over blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 7)
    texts = [edited(LONG, 3 + k % 7) for k in range(70)]
    rows = near_duplicates.near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    expected = plain_components(texts)
    assert 1 < len({c for _, c in expected.values()}) < len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected


def test_near_copies_of_a_very_long_text(spark):
    words = [str(k * 7919 % 1_000_003) for k in range(1_000_000)]
    texts = [" ".join(words), " ".join([*words[:500_000], "other", *words[500_000:]]), " ".join(words[:700_000])]
    rows = near_duplicates.near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 0, 2: 2}


def test_texts_that_only_have_copies_send_no_tokens(spark):
    # Made-up texts: one with two copies, and one with a near copy.
    words = lambda start, n: " ".join(f"w{k}" for k in range(start, start + n))
    texts = [words(0, 60), words(0, 60), words(0, 60), words(100, 60), words(100, 60) + " more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    nodes = near_duplicates.shingle_nodes(docs).where("doc_id = node")
    assert {r.doc_id for r in near_duplicates.shared_prefixes(docs, nodes).collect()} == {3, 4}
    assert {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_components(docs).collect()} == {(0, 0), (1, 0), (2, 0), (3, 3), (4, 3)}


def test_equal_short_hashes_of_one_document_stay_apart():
    tokens = np.array([3, 5, 5, 5, 9], np.int64)
    assert near_duplicates._told_apart(tokens).tolist() == [3, 5, 5 + (1 << 56), 5 + (2 << 56), 9]
    assert len(near_duplicates._told_apart(tokens[:0])) == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 140)}


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("group_bytes", [4 << 20, 500])
def test_repeated_text_equals_plain_search(docs, monkeypatch, keep_first, group_bytes):
    monkeypatch.setattr(repeated_text, "GROUP_BYTES", group_bytes)
    raw = [(t or "").encode() for t in TEXTS]
    strings = Counter(r[k : k + 400] for r in raw for k in range(len(r) - 399))
    want, seen = {}, set()
    for i, r in enumerate(raw):
        gone = np.zeros(len(r), bool)
        for k in range(len(r) - 399):
            string = r[k : k + 400]
            if string in seen if keep_first else strings[string] > 1:
                gone[k : k + 400] = True
            seen.add(string)
        want[i] = (int(gone.sum()), np.frombuffer(r, np.uint8)[~gone].tobytes())
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeated_text.remove_repeated_text(docs, keep_first=keep_first).collect()} == want


def test_suffix_matches_on_small_strings():
    text = np.frombuffer(b"abcabcabxabc", np.uint8)
    earlier, later = repeated_text.suffix_matches(text, 3)
    strings = [bytes(text[k : k + 3]) for k in range(len(text) - 2)]
    assert earlier.tolist() == [s in strings[:k] for k, s in enumerate(strings)]
    assert later.tolist() == [s in strings[k + 1 :] for k, s in enumerate(strings)]


def test_lattice_sums_over_all_segmentations():
    weights = {"▁": 0.1, "a": 0.2, "b": 0.1, "ab": 0.2, "▁a": 0.2, "bb": 0.1, lattice._OTHER: 0.1}

    def total(text):
        return sum(w * total(text[len(p) :]) for p, w in weights.items() if text.startswith(p)) if text else 1.0

    for word in ("a", "ab", "abb", "abbab"):
        assert lattice.Lattice(weights).log_marginal(word) == pytest.approx(math.log(total("▁" + word)))
    assert lattice.Lattice(weights).log_marginal("é") < math.log(0.1 * 0.1)
    counts = np.zeros(len(weights))
    lattice.Lattice(weights).add_expected("ab", counts)
    assert sum(len(p) * c for p, c in zip(weights, counts, strict=True)) == pytest.approx(3)


def test_document_scores_use_exact_counts(docs):
    model = lattice.train_lattice(docs, "doc_id % 3 <> 0")
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in enumerate(TEXTS)}
    seen = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    spread = sum(seen.values()) + len(seen) + 1
    rows = lattice.score_documents(docs, model).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(seen[w] > 0 for w in own))
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / spread) for w in own))
        assert r.score < 0


def test_archives_read_back_and_repeat_exactly(spark, scratch):
    pages = [(1, "http://a.example/x y", "é" * 600), (2, None, "é" * 600), (3, "http://b.example", None), (4, "u", "short"), (5, "u", "short"), (6, "u", "é" * 600), (None, "u", "z")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    names = []
    for run in ("one", "two"):
        manifest = warc.write_archives(frame, f"{scratch}/{run}", file_bytes=200).collect()
        names.append(sorted((m.name, m.sha256, m.records) for m in manifest))
    assert names[0] == names[1] and len(names[0]) > 1
    rows = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/one").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {1: ("revisit", 6), 2: ("revisit", 6), 3: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None), None: ("response", None)}
    for page_id, _, html in pages:
        raw = (html or "").encode()
        assert (rows[page_id].payload_bytes, rows[page_id].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
    assert bytes(rows[6].payload) == ("é" * 600).encode()


def test_chat_windows_keep_every_turn_once(spark):
    # Made-up turns, some of which look like the template's own marks.
    turns = [(1, 0, "system", "be brief"), *[(1, k, ("user", "assistant")[k % 2], f"turn {k} <|end|>\n \\n <\\| " + "word " * (k % 40)) for k in range(1, 60)], (2, 0, None, None), (2, None, "a\nb", "x"), (3, 0, "assistant", "long " * 900)]
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=200, history=60).collect()
    by_conv = {}
    for w in windows:
        assert w.n_tokens <= 200 or len(chat.read_turns(w.text)) - w.repeated == 1
        by_conv.setdefault(w.conv_id, []).extend(chat.read_turns(w.text, w.repeated))
        assert w.conv_id != 1 or chat.read_turns(w.text)[0] == ("system", "be brief")
    assert by_conv[1] == [(r, t) for c, _, r, t in turns if c == 1]
    assert by_conv[2] == [("a\nb", "x"), ("", "")]
    learnt = [chat.unescape(w.text[s.start : s.end]) for w in windows if w.conv_id == 1 for s in w.loss]
    assert learnt == [t for c, _, r, t in turns if c == 1 and r == "assistant"]


def test_chat_windows_keep_a_long_system_turn_and_drop_history_for_a_large_turn(spark):
    # Made-up turns; a turn counts four tokens more than its text.
    def windows(turns):
        frame = spark.createDataFrame([(1, k, role, text) for k, (role, text) in enumerate(turns)], "conv_id long, turn long, role string, text string")
        return chat.format_conversations(frame, budget=200, history=60).collect()

    size = lambda text: windows([("user", text)])[0].n_tokens
    per_word = (size("q7 " * 400) - 4) / 400
    system, small, large = ("q7 " * round((tokens - 4) / per_word) for tokens in (120, 25, 70))
    turns = [("system", system), *[("user", small), ("assistant", small)] * 4, ("user", large), ("assistant", small)]
    found = windows(turns)
    assert 110 <= size(system) <= 130 and len(found) > 2
    assert all(chat.read_turns(w.text)[0] == ("system", system) and w.n_tokens <= 200 for w in found)
    assert [t for w in found for t in chat.read_turns(w.text, w.repeated)] == turns


def test_chat_tokens_are_counted_before_conversations_are_gathered(spark):
    frame = spark.createDataFrame([(1, 0, "user", "x")], "conv_id long, turn long, role string, text string")
    plan = chat.format_conversations(frame)._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan[plan.index("Repartition") :]


def test_fingerprints_tell_equality_likeness_and_place():
    assert merkle.fingerprint(None) == merkle.fingerprint("") != merkle.fingerprint(" ")
    other = edited(LONG, 6)
    assert merkle.likeness(merkle.fingerprint(LONG), merkle.fingerprint(other)) > 0.6
    assert merkle.likeness(merkle.fingerprint(LONG), merkle.fingerprint(prose(300))) < 0.1
    old = "a\nb\n\nc\nd\n\ne"
    assert merkle.differing_paragraphs(old, old) == []
    assert merkle.differing_paragraphs(old, "a\nb\n\nc\nX\n\ne") == [(1, 1)]


def test_stored_fingerprints_locate_edits(spark):
    old = ["a\nb\n\nc\nd\n\ne", "same\n\ntext", None]
    new = ["a\nb\n\nc\nX\n\ne", "same\n\ntext", "now"]
    prints = merkle.add_fingerprints(
        spark.createDataFrame([(k, *pair) for k, pair in enumerate(zip(old, new, strict=True))], "doc_id long, old string, new string"), {"a": "old", "b": "new"}, drop=("old", "new")
    )
    found = merkle.edited_paragraphs(prints.selectExpr("doc_id", "a_sections sections"), prints.selectExpr("doc_id", "b_sections sections")).collect()
    assert {tuple(r) for r in found} == {(k, *place) for k in range(3) for place in merkle.differing_paragraphs(old[k], new[k])} == {(0, 1, 1), (2, 0, 0)}


def test_only_equal_texts_are_wholly_alike():
    text = prose(4000)
    near = [merkle.likeness(merkle.fingerprint(text), merkle.fingerprint(edited(text, 1) + " end")) for _ in range(20)]
    assert 0.9 < max(near) < 1


def test_leaks_are_found_and_clean_texts_left_alone(spark, docs):
    items = [(7, PASSAGE), (8, prose(40)), (9, None), (10, "")]
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(i, 7) for i, t in enumerate(TEXTS) if t and PASSAGE in t}
    assert decontaminate.common_subsequence([b"a", b"b", b"c", b"a"], [b"b", b"a", b"c", b"x", b"a"]) == 3


def reworded_missed(spark, n_items, replacements, more_items=()):
    """How many of 30 made-up leaks among 300 texts are missed: items with 15 of 40 words replaced, closing words kept."""
    dice = random.Random(11)
    items = [*(dice.choices(WORDS, k=40) for _ in range(n_items)), *more_items]
    rows = []
    for k in range(300):
        words = list(items[k % n_items]) if k % 10 == 0 else dice.choices(WORDS, k=40)
        for at in dice.sample(range(35), 15) if k % 10 == 0 else ():
            words[at] = dice.choice(replacements)
        rows.append((k, " ".join(dice.choices(WORDS, k=30 + k % 13) + words + dice.choices(WORDS, k=40))))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = decontaminate.find_leaks(texts, spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()
    return len(set(range(0, 300, 10)) - {r.doc_id for r in found if r.item_id == r.doc_id % n_items})


def test_reworded_items_are_found_among_benchmark_terms(spark):
    fillers = ["filler0", "filler1", "filler2"]
    assert reworded_missed(spark, 60, fillers, [(fillers * 14)[:40]]) == 0


def test_reworded_items_are_found_with_a_benchmark_of_one(spark):
    assert reworded_missed(spark, 1, [f"other{k}" for k in range(500)]) == 0


def test_quality_model_learns_held_out_rows(spark):
    good, bad = [prose(80) for _ in range(300)], [prose(80).upper().replace(" ", "!! ") for _ in range(300)]
    rows = [(i, t) for i, t in enumerate([*good, *bad, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600)] + [(9999, 1), (3, None)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels)
    score = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(score) == 602 and all((score[i] >= 0.3) == (i < 300) for i in range(600))
    assert quality.train_quality_model(docs, labels.limit(0)).score(np.zeros((1, len(quality.FEATURES))))[0] == 0.5
