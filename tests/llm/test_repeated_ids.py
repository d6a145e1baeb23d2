"""Documents and pages whose ids repeat or are null: no text is lost or mixed up with another."""

import hashlib
from collections import Counter

import pytest

from starlayer.llm import lattice, near_duplicates, repeated_text, warc

# Made-up texts: two near copies and two others, long enough for strings of 400 bytes.
ONE, TWO, THREE = (" ".join(f"{name}{k}" for k in range(200)) for name in ("first", "second", "third"))
ROWS = [(1, ONE), (2, ONE + " end"), (2, TWO), (3, "short"), (3, "short"), (None, THREE), (None, THREE + " end"), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    # A column with the name that numbered rows would get.
    return spark.createDataFrame([(i, t, k) for k, (i, t) in enumerate(ROWS)], "doc_id long, text string, row_id long").coalesce(1)


def test_each_text_of_a_repeated_id_is_judged_by_itself(docs):
    kept = near_duplicates.keep_first_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.row_id for r in kept.collect()) == [0, 2, 3, 5, 7]
    found = Counter((r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_components(docs).collect())
    assert found == Counter([(1, 1), (2, 1), (2, 2), (3, 3), (3, 3), (None, None), (None, None), (None, None)])


def test_repeated_strings_are_cut_from_the_text_that_holds_them(docs):
    found = Counter((r.doc_id, r.n_bytes, bytes(r.kept).decode()) for r in repeated_text.remove_repeated_text(docs).collect())
    cut = lambda text: text.removeprefix(ONE).removeprefix(THREE)
    later = {1, 6}
    assert found == Counter((i, len(t or ""), cut(t) if k in later else t or "") for k, (i, t) in enumerate(ROWS))


def test_rows_with_equal_or_no_ids_are_scored_one_by_one(docs):
    scored = lattice.score_documents(docs, lattice.train_lattice(docs, "true")).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in scored) == Counter((i, len((t or "").split()) + 1) for i, t in ROWS)


def test_pages_that_share_an_id_keep_their_payloads(spark, scratch):
    pages = [(1, "u", ONE), (1, "u", TWO), (2, "u", ONE), (2, "u", "short")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")
    found = {(r.page_id, r.payload_digest): (r.record_type, r.refers_to, r.payload and bytes(r.payload).decode()) for r in warc.read_archives(spark, f"{scratch}/archives").collect()}
    digest = lambda text: hashlib.sha1(text.encode()).hexdigest()
    assert found == {(1, digest(ONE)): ("revisit", 2, None), **{(i, digest(t)): ("response", None, t) for i, _, t in pages[1:]}}
