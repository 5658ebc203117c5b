"""Token ids of whole texts, found once per distinct word of a batch.

Byte-level, word-end and piece BPE tokenizers never merge across a single blank
between two words.  So a batch of texts is cut there, without copying it, its
distinct words are tokenized once, and their ids are laid out in text order.
Nothing is remembered from one batch to the next.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from rentgrid.llm.batches import as_array, offsets
from rentgrid.llm.token_counts import load_tokenizer

# Bytes that may follow a blank at a cut: visible ASCII and first bytes of letters, none of which starts a white space sign.
WORD_START = np.zeros(256, bool)
WORD_START[33:127] = WORD_START[0xC3:0xE0] = WORD_START[0xE4:0xF5] = True
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_END = "\x01"


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the place of each among them; NULL is an empty text."""
    texts = as_array(texts).fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[at[0] : at[-1]], at - at[0]


def with_blank(texts: pa.Array) -> pa.Array:
    """The texts with a blank before each; NULL stays."""
    return pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type))


def bytes_of_signs() -> dict[str, int]:
    """The byte that each printable sign of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


def vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int], str]:
    """Bytes and id of each token of a byte-level file, its special strings, and the mark of word ends it uses.

    A token at a word's end gets the byte ``WORD_END`` behind its own.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    added = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
    sign, end = bytes_of_signs(), spec["model"].get("end_of_word_suffix") or ""
    found = {}
    for token, i in spec["model"]["vocab"].items():
        if token not in added:
            body = token.removesuffix(end)
            found[bytes(map(sign.__getitem__, body)) + WORD_END.encode() * (body != token)] = i
    return found, added, end


class ByteWords:
    """Words of a byte-level BPE file."""

    # Words to encode together: those with one blank in front.  Others go one by one.
    usual, leading_blank = r"^ [^ ]", False

    def __init__(self, path: str, specials: bool = True):
        ranks, added, _ = vocabulary(path)
        self.specials = [*added] if specials else []
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added if specials else {})
        self.size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.size[[*ranks.values()]] = [*map(len, ranks)]

    def one(self, text: str) -> Sequence[int]:
        return self.encoding.encode(text, allowed_special="all", disallowed_special=())

    def many(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, each with the blank before it, and how many each has."""
        data, at = text_bytes(words)
        return self.split(self.encoding.encode_to_numpy(data.tobytes().decode(), disallowed_special=()), at)

    def split(self, ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ids, np.diff(np.searchsorted(np.cumsum(self.size[ids]), at, side="right"))


class MarkedWords(ByteWords):
    """Words of a lower-casing BPE file whose tokens mark the ends of words.

    The mark is written as a byte of its own, which the first merge of every word
    takes up.  Only letters that have one lower case and one form in all Unicode
    versions are marked here; words with other signs go to the tokenizer itself.
    """

    usual = "^ [\n -&(-~À-ÖØ-öø-įı-ɏ]+$"
    # White space, letters (with all bytes of longer signs), digits and others.
    KIND = np.array([0 if b in b" \n" else 1 if b > 127 or chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)], np.uint8)

    def __init__(self, path: str):
        super().__init__(path)
        self.tokenizer = load_tokenizer(path)
        ranks, added, _ = vocabulary(path)
        self.specials = [*added]
        self.encoding = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={})

    def one(self, text: str) -> Sequence[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def many(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, at = text_bytes(pc.utf8_lower(words))
        kind = self.KIND[data]
        ends = kind != np.r_[kind[1:], 0]
        ends |= kind == 2
        ends &= kind > 0
        to = offsets(np.add(kind > 0, ends, dtype=np.int64))
        marked = np.full(to[-1], ord(WORD_END), np.uint8)
        marked[to[:-1][kind > 0]] = data[kind > 0]
        return self.split(self.encoding.encode_to_numpy(marked.tobytes().decode(), disallowed_special=()), to[at])


class PieceWords:
    """Words of a sentencepiece BPE model, which puts a blank before each text."""

    usual, leading_blank, specials = r"^ [^ ]", True, ()

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)

    def one(self, text: str) -> Sequence[int]:
        return self.model.encode(text[1:], num_threads=1)

    def many(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = self.model.encode(pc.utf8_slice_codeunits(words, 1).to_pylist(), num_threads=1)
        return flat(found)


def flat(found: list[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes


class TextEncoder:
    """Turns a column of texts into one array of ids and each text's place in it."""

    def __init__(self, words: ByteWords | PieceWords):
        self.words = words

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, at = text_bytes(with_blank(texts) if self.words.leading_blank else texts)
        if not len(data):
            return np.zeros(0, np.uint32), at
        joined = data.tobytes()
        cut = np.zeros(len(data), bool)
        cut[:-1] = (data[:-1] == 32) & WORD_START[data[1:]]
        cut[1:] &= data[:-1] != 32
        # Blanks before a special string belong to it or not by rules of their own: such texts stay whole.
        marks = [mark for mark in self.words.specials if mark.encode() in joined]
        for mark in marks:
            for a, b in zip(at, at[1:]):
                if mark.encode() in joined[a:b]:
                    cut[a:b] = False
        firsts = np.zeros(len(data), bool)
        firsts[at[:-1][at[1:] > at[:-1]]] = True
        starts = np.flatnonzero(cut | firsts)
        bounds = pa.py_buffer(np.r_[starts, len(data)].astype(np.int32))
        words = pa.StringArray.from_buffers(len(starts), bounds, pa.py_buffer(joined)).dictionary_encode()
        codes, distinct = words.indices.to_numpy(), words.dictionary
        usual = pc.match_substring_regex(distinct, self.words.usual).to_numpy(zero_copy_only=False)
        for mark in marks:
            usual = usual & ~pc.match_substring(distinct, mark).to_numpy(zero_copy_only=False)
        found = [self.words.many(distinct.filter(pa.array(usual))), flat([*map(self.words.one, distinct.filter(pa.array(~usual)).to_pylist())])]
        sizes, source = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
        sizes[usual], sizes[~usual] = found[0][1], found[1][1]
        source[usual], source[~usual] = offsets(found[0][1])[:-1], offsets(found[1][1])[:-1] + len(found[0][0])
        n = sizes[codes]
        to = offsets(n)
        place = np.repeat(source[codes] - to[:-1], n)
        place += np.arange(to[-1])
        return np.concatenate([ids for ids, _ in found])[place], to[np.searchsorted(starts, at)]


@lru_cache(maxsize=2)
def text_encoder(path: str, specials: bool = True) -> TextEncoder:
    """The encoder of a tokenizer file, kept by the worker process.

    Special strings inside a text are one token each, as the library has it by
    default, or ordinary text without ``specials``.
    """
    if path.endswith(".model"):
        return TextEncoder(PieceWords(path))
    return TextEncoder(MarkedWords(path) if vocabulary(path)[2] else ByteWords(path, specials))
