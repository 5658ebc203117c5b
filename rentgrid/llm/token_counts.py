"""Token counts and ids, by looking up blank-separated parts instead of merging whole texts.

A byte-level BPE tokenizer never merges across a single blank or line break, so
a text falls into parts whose tokens don't depend on their neighbours.  Which
vocabulary strings encode alone as exactly one token is proved once, up front;
parts that are such strings count directly.  Only the others are merged by the
tokenizer, once per distinct part, and remembered within a bound.  Texts with
other white space (runs of blanks, blanks at an end) are encoded whole.
"""

from __future__ import annotations

import gc
import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.batches import text_steps

# Characters of remembered parts after which a task starts its memory afresh.
REMEMBERED_CHARS = 8_000_000
ENDINGS = ".,!?;:"


def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, without truncation, padding or threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splits_at_blanks(path: str) -> bool:
    """Whether the file is a plain byte-level BPE, whose parts between blanks are independent."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    pre = spec.get("pre_tokenizer") or {}
    plain = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    specials = spec.get("added_tokens") or []
    return (
        spec["model"]["type"] == "BPE"
        and spec.get("normalizer") is None
        and plain.items() <= pre.items()
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["content"].split() != [t["content"]] for t in specials)
    )


def whole_tokens(path: str) -> tuple[str, ...]:
    """Vocabulary strings of a leading blank and a word that encode alone as one token, without the blank."""
    tokenizer = load_tokenizer(path)
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    texts = [t for t in texts if t[:1] == " " and t[1:] and not t[1].isspace() and not t[-1].isspace() and "�" not in t]
    encoded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return tuple(t[1:] for t, e in zip(texts, encoded) if len(e.ids) == 1)


class PartEncoder:
    """Gives each text the sum of its parts' values: token counts, or ids as bytes.

    ``value`` turns a list of ids into a value; values of adjoining parts add up.
    """

    def __init__(self, path: str, value: Callable[[list[int]], int | bytes], known: Iterable[str] = ()):
        self.tokenizer, self.value, self.fast = load_tokenizer(path), value, splits_at_blanks(path)
        self.total = sum if isinstance(value([]), int) else b"".join
        self.first = self.value(self.tokenizer.encode("\n", add_special_tokens=False).ids)
        self.known = dict.fromkeys(known, 1)
        self.parts: dict = dict(self.known)
        self.chars = 0
        gc.disable()  # the memory holds no cycles, and walking it costs more than merging

    def whole(self, text: str):
        return self.value(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def values(self, texts: list[str]) -> map:
        return map(self.value, [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def learn(self, parts: set[str]) -> None:
        """Remember the value of each new part; None for one that touches other white space."""
        self.chars += sum(map(len, parts))
        words = [p for p in parts if p.isalnum()]
        self.parts.update(zip(words, self.values([" " + w for w in words])))
        split = []
        for part in parts.difference(words):
            line = part[:1] == "\n"
            body = part[1:] if line else part
            if not body or body[0].isspace() or body[-1].isspace():
                self.parts[part] = None
                continue
            word = body.rstrip(ENDINGS)
            if not word or not word[-1].isalnum():  # an ending after another sign belongs to it
                word = body
            split.append((part, line, word, body[len(word) :]))
        new = {word if line else " " + word for _, line, word, _ in split if line or word not in self.parts}
        new = [*new.union(end for *_, end in split)]
        values = dict(zip(new, self.values(new)))
        for part, line, word, end in split:
            found = self.first + values[word] if line else self.parts.get(word)
            self.parts[part] = (values[" " + word] if found is None else found) + values[end]

    def __call__(self, texts: list[str]) -> list:
        if not self.fast:
            return [self.whole(t) for t in texts]
        if self.chars > REMEMBERED_CHARS:
            self.parts, self.chars = dict(self.known), 0
        # A line break before the text makes its first part like that of any line.
        split = [("\n" + t).replace("\n", " \n").split(" ")[1:] for t in texts]
        self.learn(set().union(*split) - self.parts.keys())
        get, out = self.parts.__getitem__, []
        for text, parts in zip(texts, split):
            try:
                total = self.total(map(get, parts))
                out.append(total - self.first if self.total is sum else total[len(self.first) :])
            except TypeError:
                out.append(self.whole(text))
        return out


@lru_cache(maxsize=1)
def task_encoder(path: str, value: Callable[[list[int]], int | bytes], known: tuple[str, ...] = ()) -> PartEncoder:
    """One encoder per worker process: later tasks find the parts that earlier ones learned."""
    return PartEncoder(path, value, known)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text, without begin, end or added special tokens.

    NULL and empty texts have none.  Special strings inside a text are handled as
    the tokenizer does by default.  A column already named ``into`` is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer_path) if splits_at_blanks(tokenizer_path) else ())

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = task_encoder(tokenizer_path, len, known.value)
        for column in columns:
            counts = [n for step in text_steps(column) for n in encoder([t or "" for t in step.to_pylist()])]
            yield pa.array(counts, pa.int64())

    return docs.withColumn(into, count(F.col(text_col)))
