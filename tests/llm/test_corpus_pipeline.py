"""The whole corpus pipeline on a small folder: each stage's decisions take effect, clean documents stay."""

import random

import pytest

import corpus_pipeline
from starlayer.llm import bpe, secrets

DICE = random.Random(3)
WORDS = ["".join(DICE.choices("abcdefghiklmnoprstu", k=DICE.randint(2, 8))) for _ in range(800)]


def prose(n):
    return " ".join(DICE.choices(WORDS, k=n))


# Made-up documents: clean ones, noisy ones, a near copy, a leaked benchmark item and a credential.
GOOD, BAD = [prose(80) for _ in range(300)], [prose(80).upper().replace(" ", "!! ") for _ in range(300)]
ITEM = prose(30)
COPY, LEAK, SECRET = GOOD[0] + " end", f"{prose(40)} {ITEM} {prose(40)}", f"{prose(60)} password = q7w8e9r0t1 {prose(20)}"
TEXTS = [*GOOD, *BAD, COPY, LEAK, SECRET]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 300)) for i in range(600)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def test_every_stage_takes_effect_and_clean_documents_stay(spark, folder):
    found = {r.doc_id: bytes(r.decoded).decode() for r in bpe.decode_documents(corpus_pipeline.run(spark, folder)).collect()}
    assert set(found) == {*range(300), 602}
    plain = lambda text: text.replace("</w>", "").replace(" ", "")
    assert all(plain(found[i]) == plain(GOOD[i]) for i in range(300))
    assert "q7w8e9r0t1" not in plain(found[602]) and plain(found[602]).startswith(plain(SECRET.split("password")[0]))


def test_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_masking_keeps_columns_of_any_name(spark):
    names = ["row", "found", "key", "masked", "spans"]
    docs = spark.createDataFrame([(1, SECRET, *names), (2, "plain", *names)], "doc_id long, text string, row string, found string, KEY string, masked string, spans string")
    rows = {r.doc_id: tuple(r) for r in secrets.mask_secrets(docs).collect()}
    assert rows[2] == (2, "plain", *names) and rows[1][2:] == tuple(names)
    assert "q7w8e9r0t1" not in rows[1][1]
