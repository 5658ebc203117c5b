"""Corpus queries over the stored tables, one function ``(spark, source_dir) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm import packing
from rentgrid.llm.alignment import align_tokens
from rentgrid.llm.decontamination import with_phrase_hits
from rentgrid.llm.hard_negatives import mine_hard_negatives
from rentgrid.llm.histogram_packing import pack_by_histogram
from rentgrid.llm.language_id import learn_languages, with_language
from rentgrid.llm.preferences import judged_answer_pairs
from rentgrid.llm.quality_rules import judge_quality
from rentgrid.llm.simhash import near_duplicate_groups
from rentgrid.llm.suffix_dedup import remove_repeated_bytes
from rentgrid.llm.token_counts import with_token_counts
from rentgrid.llm.url_filter import judge_urls
from rentgrid.llm.window_dedup import remove_repeated_windows
from rentgrid.session import work_folder
from rentgrid.sources.tables import table_path


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that the environment names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "documents"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = with_token_counts(documents(spark, source_dir).select("doc_id", "text"), tokenizer_path())
    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens, packed into as few sequences of 2,048 tokens as can be found."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    pieces = packing.tokenized_pieces(docs, tokenizer_path(), 2048)
    # The ids are as large as the texts; their check value is enough here and spares moving them.
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, 2048, order_by=("doc_id", "piece", "ids_crc32"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document inside ten-word phrases of benchmark items, and the items found."""
    found = with_phrase_hits(
        documents(spark, source_dir).select("doc_id", "text"), spark.read.parquet(table_path(source_dir, "benchmark")), window=10
    )
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def held_out() -> Column:
    """A quarter of all documents, by their number, kept from language learning."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, source_dir)
    model = learn_languages(docs.where(~held_out()))
    judged = with_language(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(documents(spark, source_dir), shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without 50-word passages of earlier ones."""
    cut = remove_repeated_windows(documents(spark, source_dir), window=50)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without 100-byte strings that start earlier."""
    cut = remove_repeated_bytes(documents(spark, source_dir).select("doc_id", "text"), window=100)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    judged = judge_quality(documents(spark, source_dir), spark.read.parquet(table_path(source_dir, "labels")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
JUNK_WORDS = ["ads", "adult", "bet", "bets", "betting", "casino", "casinos", "pills", "porn", "spam"]
# A label of the host is the word or has it between hyphens: casino.org and free-bets.net, not alphabets.org.
BLOCKED_URLS = [
    f"{before}{word}{after}" for word in JUNK_WORDS for before in ("", "*.", "*-") for after in ("", ".**", "-**", ":**", "/**")
]


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled, and the rule that says so."""
    pages = spark.read.parquet(table_path(source_dir, "pages")).select("page_id", "url")
    return judge_urls(pages, URL_RULES, BLOCKED_URLS).drop("url")


def window_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's word tokens in sequences of up to 4,096, almost without padding."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    pieces = packing.tokenized_pieces(docs, tokenizer_path("word_bpe_49k.json"), 4096, end_id=2)
    packed = pack_by_histogram(pieces, 4096, order_by=("doc_id", "start", "length"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    docs = documents(spark, source_dir)
    return align_tokens(docs, tokenizer_path(), tokenizer_path("piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of other labels that score almost as high as the positives of every hundredth vector."""
    rows = spark.read.parquet(table_path(source_dir, "embeddings"))
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    # Every seventh label is moved on, so that near neighbours of another label exist.
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    whole = F.transform(x, lambda v: F.floor(v.cast("double") * 256))
    return mine_hard_negatives(rows.where(finite).select("vec_id", label.alias("label"), whole.alias("vector")), F.col("vec_id") % 100 == 0)


def preference_pairs(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the judged answer pairs to train on and, in a table of their own, those set aside; return the former."""
    root = root or work_folder(spark, "preference_pairs")
    judged = judged_answer_pairs(spark.read.parquet(table_path(source_dir, "answer_pairs")))
    judged.write.mode("overwrite").parquet(f"{root}/judged_pairs")
    judged = spark.read.parquet(f"{root}/judged_pairs")
    judged.where("reason is not null").select("pair_id", "reason").write.mode("overwrite").parquet(f"{root}/pairs_set_aside")
    return judged.where("reason is null").drop("reason")
