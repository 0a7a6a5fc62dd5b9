"""Find licence notices in texts by diagonal voting.

Every run of k words of a text is hashed and joined to the places where the same
run stands in a template. Each match votes for the diagonal (place in the text
less place in the template) on which a whole copy of the template would lie.
Neighbouring diagonals are merged, as a word more or less in the text moves the
rest of the notice. A span counts if enough of the template's words are covered in
a stretch of about its length; a phrase needs all its words in a row.

A word is a run of ASCII letters and digits and of all other characters beyond
ASCII; A-Z are read as a-z.

Defined results: a null text is read as empty and holds no notice; rows that repeat
an id are documents of their own; null ids are kept; other columns are ignored; an
empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewatch.llm.shingles import rolling_hashes, word_hashes
from pagewatch.llm.text import small_batches

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAPS = np.ones(256, bool)
GAPS[128:] = GAPS[48:58] = GAPS[65:91] = GAPS[97:123] = False

# Names of licences that count wherever they stand.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]

# Common notices and the opening sentences of licence texts.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc", "Licensed under CC BY 4.0"),
    ("cc", "Licensed under CC BY-SA 4.0"),
    ("cc", "Licensed under CC BY-NC 4.0"),
    ("cc", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]


@dataclass(frozen=True)
class Voting:
    """Phrases are matched by runs of `phrase_run` words, notices by runs of
    `notice_run`. Diagonals up to `drift` apart are one notice. It counts from a
    `share` of its words, within `stretch` times its length."""

    phrase_run: int = 2
    notice_run: int = 3
    drift: int = 3
    share: float = 0.7
    stretch: float = 1.5


def _templates(spark: SparkSession, phrases: list, notices: list, v: Voting) -> DataFrame:
    """One row for each run of words of each template. The table has as many rows
    as the templates have words, whatever is scanned."""
    rows = []
    for number, (label, text) in enumerate([*phrases, *notices]):
        phrase = number < len(phrases)
        k, w = v.phrase_run if phrase else v.notice_run, word_hashes(text, GAPS)
        rows += [(int(h), number, label, phrase, k, len(w), at)
                 for at, h in enumerate(rolling_hashes(w, k).view(np.int64))]
    return spark.createDataFrame(
        rows, "gram long, template int, label string, phrase boolean, run int, words int, at int")


def _grams(documents: DataFrame, runs: list[int], piece: int = 16_384) -> DataFrame:
    """The hashes of all runs of words of every text, in pieces of bounded length:
    doc_id, text_hash, start and grams."""
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def run(batches):
        for b in batches:
            for i, text in enumerate(b.column("text")):
                w, made = word_hashes(text.as_py(), GAPS), []
                for k in runs:
                    grams = rolling_hashes(w, k).view(np.int64)
                    made += [(start, grams[start:start + piece]) for start in range(0, len(grams), piece)]
                for first in range(0, len(made), 16):
                    starts, grams = zip(*made[first:first + 16])
                    offsets = np.cumsum([0, *map(len, grams)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(b.column("doc_id")[i], len(starts)), pa.repeat(b.column("text_hash")[i], len(starts)),
                         pa.array(starts, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(grams)))],
                        ["doc_id", "text_hash", "start", "grams"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_hash long, start long, grams array<long>")


def license_spans(documents: DataFrame, phrases: list = PHRASES, notices: list = NOTICES,
                  voting: Voting = Voting()) -> DataFrame:
    """The verified spans: doc_id, text_hash, label, phrase (whether it is one),
    start and end in words, and the share of the template's words found."""
    v, spark = voting, documents.sparkSession
    small_batches(spark)
    templates = F.broadcast(_templates(spark, phrases, notices, v))
    owner = ["doc_id", "text_hash", "template", "label", "phrase", "run", "words"]
    votes = _grams(documents, sorted({v.phrase_run, v.notice_run})) \
        .select("doc_id", "text_hash", "start", F.posexplode("grams").alias("offset", "gram")) \
        .join(templates, "gram") \
        .withColumn("diagonal", F.col("start") + F.col("offset") - F.col("at")) \
        .groupBy(*owner, "diagonal").agg(F.collect_set("at").alias("at"))
    along = Window.partitionBy(*owner).orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(v.drift)
    spans = votes.withColumn("new", F.coalesce(apart, F.lit(True)).cast("long")) \
        .withColumn("span", F.sum("new").over(along)) \
        .groupBy(*owner, "span").agg(
            F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"),
            F.min(F.col("diagonal") + F.array_min("at")).alias("start"),
            F.max(F.col("diagonal") + F.array_max("at") + F.col("run")).alias("end"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("at", lambda a: F.sequence(a, a + F.col("run") - 1)))))
    return spans.withColumn("share", covered / F.col("words")) \
        .where((F.col("share") >= F.when(F.col("phrase"), 1.0).otherwise(v.share))
               & (F.col("end") - F.col("start") <= v.stretch * F.col("words"))) \
        .select("doc_id", "text_hash", "label", "phrase", "start", "end", "share")


def scan_licenses(documents: DataFrame, phrases: list = PHRASES, notices: list = NOTICES,
                  voting: Voting = Voting()) -> DataFrame:
    """One row for each document: `n_words`; number of phrases (`n_base`), where
    the first and the last one start, and their labels; the labels of all spans;
    and as `score` the highest share of a template's words that a span holds."""
    labels = lambda only: F.array_join(F.array_sort(F.collect_set(F.when(only, F.col("label")))), ",")
    phrase_start = F.when(F.col("phrase"), F.col("start"))
    found = license_spans(documents, phrases, notices, voting) \
        .groupBy(F.col("doc_id").alias("id_"), F.col("text_hash").alias("hash_")).agg(
            F.count(phrase_start).alias("n_base"), F.min(phrase_start).alias("first_word"),
            F.max(phrase_start).alias("last_word"), labels(F.col("phrase")).alias("base_labels"),
            labels(F.lit(True)).alias("labels"), F.max("share").alias("score"))
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("id_")) & (F.col("text_hash") == F.col("hash_")), "left") \
        .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word",
                "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
