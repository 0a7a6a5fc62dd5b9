"""Quality rules with risk-controlled cutoffs.

A document is measured once (words, symbols, repeated lines, repeated word
windows, capitals). Each rule rejects documents above a cutoff of one measure.
The cutoffs come from labelled documents: in each stratum (language) a rule
tries its cutoffs from lenient to strict and keeps the strictest one for which
the exact binomial tail shows that it rejects at most its share of the good
documents. Testing in that fixed order needs no correction within a rule; the
rules and strata share the error probability evenly. All rules of a stratum
together therefore reject at most `risk` of its good documents, with
probability `1 - error` over all strata.

Everything is built from SQL functions. Defined results: a null or empty text
has no words and fails the base rules; a stratum without enough labels gets no
cutoffs, so only the base rules reject there; a null language is a stratum of
its own; a document labelled twice counts as good only if both labels say so.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewatch.llm.text import SPACE, WORD, broadcast_if_small, cut_lineage, let

SYMBOLS = r"[#*$%&|<>]"



@dataclass(frozen=True)
class Risk:
    """`risk` is the largest share of good documents that the rules may reject
    in a stratum, `error` the probability that this fails anywhere. `cutoffs`
    are tried from the first to the last."""

    risk: float = 0.02
    error: float = 0.05
    cutoffs: tuple[float, ...] = (0.8, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05)


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more.

    Windows are compared by hash. Only a text that has a repeated window sorts
    them, so that equal windows are neighbours."""
    def covered(hashes: Column) -> Column:
        in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        twice = let(in_order, lambda s: F.filter(
            s, lambda w, i: F.coalesce(F.get(s, i - 1)["hash"] == w["hash"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["hash"] == w["hash"], F.lit(False))))
        return F.size(F.array_distinct(F.flatten(F.transform(
            twice, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))

    hashes = let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))
    return F.when(F.size(words) < 4, 0).otherwise(
        let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def measure(documents: DataFrame) -> DataFrame:
    """One row for each document: doc_id, lang, the counts and the measures."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    counts = documents.select("doc_id", "lang", let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
        .alias("lines"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")
    return counts.select(
        "doc_id", "lang", "w.n_words", "word_chars", "n_symbols", F.col("lines.dup").cast("long").alias("n_dup_lines"),
        "w.n_repeat_words",
        F.struct(share(F.col("n_symbols"), F.col("word_chars")).alias("symbols"),
                 share(F.col("n_capitals"), F.col("word_chars")).alias("capitals"),
                 share(F.col("lines.dup"), F.col("lines.all")).alias("repeated_lines"),
                 share(F.col("w.n_repeat_words"), F.col("w.n_words")).alias("repeated_words")).alias("shares")) \
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), summed from the logarithms of its terms.
    Counts above the mean are never evidence of a lower rate: they give 1."""
    start = F.struct((n * F.log1p(F.lit(-p))).alias("term"), F.exp(n * F.log1p(F.lit(-p))).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + F.log(F.lit(p / (1 - p)))
        return F.struct(term.alias("term"), (state["sum"] + F.exp(term)).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>"))
    return F.when(k > n * p, 1.0).otherwise(F.aggregate(steps, start, add, lambda s: s["sum"]))


def select_cutoffs(measured: DataFrame, labels: DataFrame, settings: Risk = Risk()) -> DataFrame:
    """For each stratum and rule the strictest certified cutoff, null if none:
    `lang` and `limits`, a struct with one field for each rule."""
    rules = measured.schema["shares"].dataType.names
    s = settings
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    held = measured.where(~F.col("base_failed")).join(good, "doc_id")
    rejected = [F.array(*[F.count_if(F.col(f"shares.{r}") > c) for c in s.cutoffs]).alias(r) for r in rules]
    strata = held.groupBy("lang").agg(F.count("*").alias("n"), *rejected) \
        .withColumn("strata", F.count("*").over(Window.partitionBy()))

    def strictest(rule: str) -> Column:
        tests = F.arrays_zip(F.array(*[F.lit(c) for c in s.cutoffs]).alias("cutoff"), F.col(rule).alias("k"))
        passes = lambda k: binomial_tail(k, F.col("n"), s.risk / len(rules)) <= s.error / len(rules) / F.col("strata")
        start = F.struct(F.lit(True).alias("open"), F.lit(None).cast("double").alias("cutoff"))

        def step(state: Column, test: Column) -> Column:
            certified = state["open"] & passes(test["k"])
            return F.struct(certified.alias("open"),
                            F.when(certified, test["cutoff"]).otherwise(state["cutoff"]).alias("cutoff"))

        return F.aggregate(tests, start, step, lambda end: end["cutoff"])

    return strata.select("lang", F.struct(*[strictest(r).alias(r) for r in rules]).alias("limits"))


def judge(documents: DataFrame, labels: DataFrame, settings: Risk = Risk()) -> DataFrame:
    """Measure every document and add `kept`: it passes the base rules and no
    measure exceeds its stratum's cutoff."""
    measured = cut_lineage(measure(documents))
    limits = broadcast_if_small(select_cutoffs(measured, labels, settings).withColumnRenamed("lang", "stratum"))
    exceeded = F.lit(False)
    for rule in measured.schema["shares"].dataType.names:
        exceeded = exceeded | F.coalesce(F.col(f"shares.{rule}") > F.col(f"limits.{rule}"), F.lit(False))
    return measured.join(limits, F.col("lang").eqNullSafe(F.col("stratum")), "left") \
        .withColumn("kept", ~F.col("base_failed") & ~exceeded).drop("stratum")
