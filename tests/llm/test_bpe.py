"""Byte-pair codec against the tokenizers library, on odd and ordinary texts."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starlayer.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
CODEC = bpe._codec(bpe._vocabulary(PATH))
LIBRARY = Tokenizer.from_file(PATH)

# Made up for the test: contractions, signs, marks, special tokens, control characters.
TEXTS = [
    "The cat's 42 hats, aren't they?!", "ÉLÈVE naïve Straße ΟΔΟΣ Σ İstanbul", "é å Å",
    "<|startoftext|>hi<|endoftext|>there <|endoftext", "a\x1cb c\x85d e　f​g", "日本語 مرحبا 🙂🙂",
    " \n\t ", "a" * 3000, "!?" * 2000, "x", "''s 'S'll",
]


@pytest.mark.parametrize("text", TEXTS)
def test_same_ids_and_text_as_library(text):
    ids = LIBRARY.encode(text, add_special_tokens=False).ids
    assert CODEC.encode(text) == ids
    assert CODEC.decode_bytes(ids).decode() == LIBRARY.decode(ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("abcdeth 'SsLl.,!\n1"), st.characters(max_codepoint=0x2FFF, exclude_categories=("Cs", "Cn"))), max_size=40))
def test_any_text_matches_library(text):
    assert CODEC.encode(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_documents_with_nulls_empties_and_extra_columns(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, "Hello there", "z"), (3, "Hello there", "z")], "doc_id long, text string, ids string")
    rows = bpe.decode_documents(bpe.encode_documents(docs)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [0, 0, 2, 2]
    assert bytes(rows[2].decoded) == b"hello</w> there</w>"
    assert bpe.encode_documents(docs.limit(0)).count() == 0
