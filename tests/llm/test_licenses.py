import pytest

from starlayer.llm.license_templates import TEMPLATES
from starlayer.llm.licenses import automaton_matches, compile_template, license_matches, phrase_places, words_of


def _found(template, text):
    return automaton_matches(words_of(text.encode()), compile_template("x", template))


def test_mandatory_words_must_stand_word_for_word():
    assert _found("use <<optional>>and sell<</optional>> it freely", "You may USE it, freely!") == [(2, 3)]
    assert _found("use <<optional>>and sell<</optional>> it freely", "use and sell it freely use and it freely") == [(0, 5)]
    assert _found("by <<any 2>> as is", "by a b as is; by as is; by a b c as is") == [(0, 5), (5, 3)]
    assert _found("a b", "a a b a b") == [(1, 2), (3, 2)]
    assert _found("a <<optional>>b <<optional>>c<</optional>><</optional>>", "a b c a b a") == [(0, 3), (3, 2), (5, 1)]
    assert _found("a <<any 1>>", "") == []


def test_bad_templates_are_refused():
    for template in ("a <<optional>>b", "<<any 3>>"):
        with pytest.raises(ValueError):
            compile_template("x", template)


def test_every_template_accepts_its_own_wording_and_no_damaged_one():
    import re

    for label, template in TEMPLATES:
        plain = re.sub(r"<<any \d+>>", " ", re.sub(r"<</?optional>>", " ", template))
        words = words_of(plain.encode())
        automaton = compile_template(label, template)
        assert automaton_matches(words, automaton) == [(0, len(words))]
        assert automaton_matches([w for w in words if w not in automaton.key.split()[:1]], automaton) == []


def test_phrase_places_counts_words():
    assert list(phrase_places(b" a b a b a ", b"a b a")) == [0, 2]
    assert list(phrase_places(b"  ", b"a")) == []


def test_rows_of_documents(spark):
    rows = [
        (1, "Released under the MIT License.", "x"), (1, "Released under the MIT License.", "x"), (2, None, "x"), (3, "", None),
        (None, "the mit-license, MIT LICENSE; é", "x"), (4, "summit license", "x"), (5, "word " * 300_000 + "Apache License", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, matches string")
    got = sorted(((r.doc_id or 0, r.n_words, sorted((m.kind, m.label, m.first_word, m.n_words) for m in r.matches)) for r in license_matches(docs).collect()))
    mit = [("name", "mit", 3, 2), ("wording", "mit", 0, 5)]
    assert got == [
        (0, 6, [("name", "mit", 1, 2), ("name", "mit", 3, 2)]), (1, 5, mit), (1, 5, mit), (2, 0, []), (3, 0, []), (4, 2, []),
        (5, 300_002, [("name", "apache", 300_000, 2)]),
    ]
    assert license_matches(docs.limit(0)).count() == 0
