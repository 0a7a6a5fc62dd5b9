"""From raw documents to packed training sequences.

Each stage works on all rows that the stage before it kept. The first four
return documents, the last one places them in sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewatch.llm import mixing, ngram_join, packing, quality_classifier, surrogates
from pagewatch.llm.text import read_table
from pagewatch.session import run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    sample = quality_classifier.labelled_sample(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.keep_good(docs, quality_classifier.fit(sample))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.keep_one_of_each(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets."""
    return surrogates.replace_entities(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and drop documents so that the sources meet their weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the mixed documents in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder. Each result is
    written as Parquet to the shared folder and read again by the next stage."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
