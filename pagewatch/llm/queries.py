"""Each operator applied to its whole table in a data folder, with production
settings. Every function takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewatch.llm import (
    fill_in_middle,
    license_scan,
    main_text,
    mixing,
    ngram_join,
    packing,
    quality_classifier,
    quality_rules,
    surrogates,
    vector_search,
    web_archive,
)
from pagewatch.llm.text import read_table
from pagewatch.session import run_folder


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, learning from the labels outside the
    held-out third of the ids."""
    documents = read_table(spark, data_dir, "documents")
    sample = quality_classifier.labelled_sample(documents, read_table(spark, data_dir, "labels"))
    scores = quality_classifier.score(documents, quality_classifier.fit(sample))
    return scores.select("doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"),
                         "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data and secrets."""
    return surrogates.replace_entities(read_table(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and say whether the quality rules keep it."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in training sequences of the permitted lengths."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector id."""
    vectors = vector_search.scaled_vectors(read_table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return main_text.main_texts(pages, main_text.tag_weights(pages))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every web page to WARC files and list the records read back."""
    pages = web_archive.mark_revisits(read_table(spark, data_dir, "pages"))
    files = web_archive.write_archives(pages, run_folder(spark, "archives"))
    return web_archive.read_archives(files).drop("html", "url")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that near-duplicate links connect."""
    return ngram_join.link_components(read_table(spark, data_dir, "documents")).drop("variant", "label")


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange every document for fill-in-middle training, and rebuild its text
    from the output."""
    made = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
