"""Language identification with a Bloom filter whose cells hold one bit per language.

A lookup of an n-gram returns at once all languages that contain it.  A text's
n-grams are counted per language, the counts are corrected for the filter's
false positives, and the language with the largest share wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.batches import encoded, offsets, text_steps

GRAM = 4
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
UNKNOWN = "und"
# Bytes that aren't letters become blanks, so that digits and signs don't count.
LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All 4-byte n-grams of the lower-cased texts, and each text's first and end among them."""
    padded = [b" %s " % b" ".join(t.translate(LETTERS).split()) for t in encoded(pc.utf8_lower(texts))]
    at = offsets([len(t) for t in padded])
    data = np.frombuffer(b"".join(padded) + b"   ", np.uint8).astype(np.uint32)
    codes = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    return codes, at[:-1], np.maximum(at[1:] - (GRAM - 1), at[:-1])


class LanguageFilter:
    """Bit-sliced Bloom filter: eight languages share a slice of byte cells."""

    def __init__(self, grams_of: dict[str, np.ndarray], cells_per_gram: int = 16):
        self.languages = sorted(grams_of)
        size = max([len(g) for g in grams_of.values()], default=1) * cells_per_gram
        self.shift = np.uint64(64 - max(10, int(size - 1).bit_length()))
        cells = 1 << 64 - int(self.shift)
        self.slices = [np.zeros(cells, np.uint8) for _ in range(0, len(self.languages), 8)]
        for i, language in enumerate(self.languages):
            for place in self.places(np.asarray(grams_of[language], np.uint32)):
                self.slices[i // 8][place] |= np.uint8(1 << i % 8)
        full = [np.count_nonzero(self.slices[i // 8] >> i % 8 & 1) / cells for i in range(len(self.languages))]
        self.false_rate = np.array(full) ** len(FACTORS)

    def places(self, codes: np.ndarray) -> list[np.ndarray]:
        return [codes.astype(np.uint64) * np.uint64(f) >> self.shift for f in FACTORS]

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language: the share of n-grams it contains, less false positives."""
        codes, first, end = grams(texts)
        places = self.places(codes)
        found = np.zeros((len(texts), len(self.languages)))
        for s, cells in enumerate(self.slices):
            masks = cells[places[0]]
            for place in places[1:]:
                masks &= cells[place]
            for i in range(8 * s, min(8 * s + 8, len(self.languages))):
                counted = offsets(masks >> i % 8 & 1)
                found[:, i] = counted[end] - counted[first]
        found /= np.maximum(end - first, 1)[:, None]
        return np.clip((found - self.false_rate) / (1 - self.false_rate), 0, 1)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", docs_per_language: int = 4000) -> LanguageFilter:
    """Fit the filter on rows with a language.

    Of each language about ``docs_per_language`` rows are learned from, chosen by a
    hash of the text, so the filter doesn't grow with the corpus.  Every n-gram of
    these rows gets the bit of each language that it occurs in.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("lang")).count().collect()}
    if not counts:
        return LanguageFilter({})
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, docs_per_language / n)]), F.col("lang"))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                for step in text_steps(pa.array(batch["text"].filter(pc.equal(batch["lang"], lang)))):
                    codes, first, end = grams(step)
                    inside = np.zeros(len(codes) + 1, np.int64)
                    np.add.at(inside, first, 1)
                    np.add.at(inside, end, -1)
                    own = np.unique(codes[np.cumsum(inside)[:-1] > 0]).astype(np.int64)
                    yield pa.record_batch([pa.array([lang] * len(own), pa.string()), pa.array(own)], ["lang", "gram"])

    distinct = sample.mapInArrow(found, "lang string, gram long").distinct().toArrow()
    return LanguageFilter({k: distinct["gram"].filter(pc.equal(distinct["lang"], k)).to_numpy().astype(np.uint32) for k in counts})


def with_language(docs: DataFrame, model: LanguageFilter, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the winning language's corrected share of n-grams (0 to 1).

    Texts that are NULL or hold no letter get ``und`` and 0, and so do all texts if
    no language was learned.  Of equal shares the language first in the alphabet wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for column in columns:
            names, scores = [pa.array([], pa.string())], [pa.array([], pa.float64())]
            for step in text_steps(column):
                lettered = pc.fill_null(pc.match_substring_regex(step, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                if not own.languages:
                    names.append(pa.array([UNKNOWN] * len(step)))
                    scores.append(pa.array(np.zeros(len(step))))
                    continue
                shares = own.shares(step)
                best = shares.argmax(axis=1)
                names.append(pa.array(np.where(lettered, np.array(own.languages, object)[best], UNKNOWN), pa.string()))
                scores.append(pa.array(np.where(lettered, shares.max(axis=1), 0.0)))
            yield pa.StructArray.from_arrays([pa.concat_arrays(names), pa.concat_arrays(scores)], fields=list(kind))

    judged = docs.drop("lang_pred", "score").withColumn("_judged", judge(F.col(text_col)))
    return judged.select("*", "_judged.lang_pred", "_judged.score").drop("_judged")
