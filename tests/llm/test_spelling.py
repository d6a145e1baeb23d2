import random

import pytest

from starlayer.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts: dict[str, int], ratio: int = 10) -> set[tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("trie_word", [48, 6])
def test_equals_brute_force(spark, monkeypatch, trie_word):
    monkeypatch.setattr(spelling, "TRIE_WORD", trie_word)
    rnd = random.Random(trie_word)
    counts = {}
    for _ in range(500):
        word = "".join(rnd.choice("abé") for _ in range(rnd.randint(1, 11)))
        counts[word] = 10 ** rnd.randint(0, 4) + rnd.randint(0, 1)
    rows = spark.createDataFrame([(None, 3, "x"), *((w, n, "x") for w, n in counts.items())], "word string, n long, letters string")
    got = spelling.spelling_variants(rows).collect()
    assert len(got) == len(counts)
    assert set(map(tuple, got)) == brute_force(counts)


def test_very_long_words(spark):
    long = "".join(random.Random(1).choices("abcdefgh", k=60_000))
    counts = {long: 50, long[:40_000] + "x" + long[40_001:]: 5, long[1:]: 2, "a" * 47: 1, "a" * 48: 1, "a" * 49: 1, "a" * 50: 1}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {(r.word, r.n_near, r.root) for r in got.collect()} == {
        (long, 2, long), (long[:40_000] + "x" + long[40_001:], 1, long), (long[1:], 1, long),
        ("a" * 47, 1, "a" * 47), ("a" * 48, 2, "a" * 48), ("a" * 49, 2, "a" * 49), ("a" * 50, 1, "a" * 50),
    }


def test_counts_runs_of_letters(spark):
    docs = spark.createDataFrame([("Éclairs éclairs Testing, TESTING testing2", 1), (None, 2), ("", 3), ("short short", 4)], "text string, n int")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("testing", 3)}
    assert {tuple(r) for r in spelling.word_counts(docs, 5, 1).collect()} == {("testing", 3), ("Éclairs", 1), ("éclairs", 1), ("short", 2)}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0
