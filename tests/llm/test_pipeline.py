"""Stages of the corpus pipeline on small rows."""

import random

import pytest

from corpus_pipeline import (
    cut_benchmark_passages, cut_repeated_text, keep_known_languages, keep_one_of_near_duplicates, pack_sequences, run
)

# Texts made up for the tests; the last four have no language to be told by.
TEXTS = ["the cat sat on the mat and the dog sat on the cat", "le chat et le chien sont dans la maison", "A", "7) b.\n", "12 34", None]


@pytest.mark.parametrize("langs", [["en", "fr", "en", "fr", "en", "fr"], [None] * 6])
def test_texts_with_letters_stay_without_a_language_to_compare(spark, langs):
    docs = spark.createDataFrame([*zip(range(6), TEXTS, langs)], "doc_id long, text string, lang string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3]


def test_noise_beside_learned_languages_goes(spark):
    rows = [(0, TEXTS[0], "en"), (1, "xqzj vkwx qqzz jjxk", None), (2, "xq", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r.doc_id for r in keep_known_languages(spark, docs, "").collect()] == [0]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents of made-up words: a copy, a passage that two share, one of a benchmark item, and clean ones."""
    random.seed(4)
    text = lambda n: " ".join("".join(random.choices("aeiounrst", k=random.randint(3, 8))) for _ in range(n))
    clean, passage, item = [text(80) for _ in range(4)], text(60), text(15)
    texts = [*clean, clean[1], f"{text(30)} {passage} {text(30)}", f"{text(30)} {passage} {text(30)}", f"{text(30)} {item} {text(30)}"]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, passage, item


def test_each_stage_removes_its_own_and_keeps_the_rest(spark, corpus):
    folder, texts, passage, item = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = lambda stage: {r.doc_id: r.text for r in stage(spark, docs, folder).collect()}
    whole = dict(enumerate(texts))
    assert result(keep_one_of_near_duplicates) == {i: t for i, t in whole.items() if i != 4}
    cut = result(cut_repeated_text)
    assert {i: cut.get(i) for i in range(4)} == dict(enumerate(texts[:4])) and 4 not in cut
    assert cut[5] == texts[5] and passage not in cut[6] and cut[7] == texts[7]
    clean = result(cut_benchmark_passages)
    assert {i for i, t in whole.items() if clean[i] != t} == {7} and item not in clean[7]
    assert {r.doc_id for r in pack_sequences(spark, docs, folder).collect()} == set(whole)


def test_the_whole_run(spark, corpus):
    assert {r.doc_id for r in run(spark, corpus[0]).collect()} == {0, 1, 2, 3, 5, 6, 7}
