"""Ids found per distinct word equal those of the tokenizer libraries."""

import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings, strategies as st

from rentgrid.llm.token_counts import load_tokenizer
from rentgrid.llm.word_ids import text_encoder

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
# Made up for the tests: signs that white space, case, contractions and special strings turn on.
SIGNS = [*" \n\t\r\x01\x0b\x1c\x85\xa0 　aAbzß0129.,'!-_́éÉİıſǅΣσςж語🙂▁", "'s", "'LL", " the", "<|endoftext|>", "  ", "don't"]


def library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return path, sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = load_tokenizer(path)
    return path, lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def ids_of(path, texts):
    ids, at = text_encoder(path)(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(at, at[1:])]


@pytest.mark.parametrize("name", FILES)
def test_made_up_texts(name):
    path, encode = library(name)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(SIGNS), max_size=12).map("".join), max_size=5))
    def check(texts):
        assert ids_of(path, texts) == [encode(t) for t in texts]

    check()


@pytest.mark.parametrize("name", FILES)
def test_each_sign_of_the_plain_planes(name):
    path, encode = library(name)
    texts = [f"x {chr(c)}y {chr(c)} a{chr(c)}1 {chr(c)}{chr(c)}" for c in [*range(1, 0x600), *range(0x2000, 0x2100)]]
    assert ids_of(path, texts) == [encode(t) for t in texts]


@pytest.mark.parametrize("name", FILES[:2])
def test_each_vocabulary_string(name):
    path, encode = library(name)
    tokenizer = load_tokenizer(path)
    texts = ["a " + tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    assert ids_of(path, texts) == [encode(t) for t in texts]


def test_null_and_slices():
    path, encode = library(FILES[0])
    texts = pa.array(["no", None, "", "one two", "three four"]).slice(1, 3)
    ids, at = text_encoder(path)(texts)
    assert at.tolist() == [0, 0, 0, len(ids)] and ids.tolist() == encode("one two")
    assert np.array_equal(text_encoder(path)(texts.slice(0, 0))[1], [0])


@pytest.mark.parametrize("name", FILES[:2])
def test_special_string_after_a_leading_blank(name):
    path, encode = library(name)
    texts = [" <|endoftext|>", " a<|endoftext|> b", " a b"]  # made up for the test
    assert ids_of(path, texts) == [encode(t) for t in texts]
