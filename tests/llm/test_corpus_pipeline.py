"""The whole chain of stages on a small invented corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    r = random.Random(5)
    plain = "the river carried old boats past quiet green fields while people talked about rain and work".split()
    junk = "BUY!!! $$$ click >>> FREE ### win %%% NOW".split()
    text = lambda words, n: " ".join(r.choice(words) + (str(r.randrange(9)) if r.random() < .2 else "") for _ in range(n))
    rows = [(i, text(plain if i % 2 else junk, 80), "en", f"s{i % 3}", 0) for i in range(300)]
    copy = text(plain, 90)
    # A made-up address that must not reach the sequences.
    rows += [(1000 + i, f"{copy} write to anna@mail.example", "en", "s1", 0) for i in range(30)]
    rows += [(2000, None, None, None, None), (2001, "", "en", "s0", 0), (2002, text(plain, 9000), "en", None, 0)]
    folder = str(tmp_path / "data")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    documents = spark.createDataFrame(rows, schema)
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(300)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = docs
        if name != "packing":
            assert docs.columns == documents.columns
    ids = {name: [x[0] for x in df.select("doc_id").collect()] for name, df in kept.items()}
    assert {i for i in range(300) if i % 2} <= set(ids["quality"]) and len([i for i in ids["quality"] if i < 300]) < 170
    assert [i for i in ids["near_copies"] if 1000 <= i < 1030] == [1000]
    assert kept["personal_data"].where("text like '%anna@mail%'").count() == 0
    words = kept["mixing"].selectExpr("sum(regexp_count(text, '[^\\\\x20\\\\x09-\\\\x0D]+')) n").first().n
    assert words == kept["packing"].selectExpr("sum(length) n").first().n
    assert corpus_pipeline.run(spark, folder).count() == kept["packing"].count()
