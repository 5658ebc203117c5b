"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and works on all documents that the
stage before it kept.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm import packing
from rentgrid.llm.decontamination import with_phrase_hits
from rentgrid.llm.language_id import UNKNOWN, learn_languages, with_language
from rentgrid.llm.queries import documents, tokenizer_path
from rentgrid.llm.simhash import near_duplicate_groups
from rentgrid.llm.suffix_dedup import remove_repeated_bytes
from rentgrid.session import work_folder
from rentgrid.sources.tables import table_path

# Texts with a smaller share of n-grams of any known language are taken for noise.
LEAST_LANGUAGE_SHARE = 0.3
# Texts without an n-gram: one letter that is a single byte in lower case (as those of İ and the Kelvin sign are), among ASCII signs.
ONE_LETTER = r"^[\x00-@\[-`{-\x7F]*[A-Za-z\u0130\u212A][\x00-@\[-`{-\x7F]*$"


def with_text(docs: DataFrame, text, columns: list[str]) -> DataFrame:
    """Put in a new text, and its length where the documents have one."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a letter or in no language that the corpus labels.

    Texts too short for an n-gram stay, and so do all with letters if no language could be learned.
    """
    model = learn_languages(docs)
    if not model.false_rate.any():  # no language has an n-gram
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = with_language(docs, model)
    known = (F.col("score") >= LEAST_LANGUAGE_SHARE) | F.col("text").rlike(ONE_LETTER)
    return judged.where((F.col("lang_pred") != UNKNOWN) & known).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group (and any without an id)."""
    first = near_duplicate_groups(docs, shingle=3, max_bits=3).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut 100-byte strings that start earlier; documents of which nothing is left go."""
    cut = remove_repeated_bytes(docs, window=100)
    text = F.col("kept").cast("string")
    # A cut may halve a character: its rest goes too.
    whole = F.when(F.is_valid_utf8(text), text).otherwise(F.replace(F.make_valid_utf8(text), F.lit("�"), F.lit("")))
    return with_text(cut.where("n_bytes = 0 or length(kept) > 0"), whole, docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of ten words or more that benchmark items hold."""
    found = with_phrase_hits(docs, spark.read.parquet(table_path(source_dir, "benchmark")), window=10)
    return with_text(found, F.coalesce("hits.clean", "text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2,048."""
    pieces = packing.tokenized_pieces(docs.select("doc_id", "text"), tokenizer_path(), 2048)
    return packing.pack(pieces, 2048, order_by=("doc_id", "piece", "start"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("benchmark", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder and read again."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        path = work_folder(spark, f"corpus-{name}")
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
