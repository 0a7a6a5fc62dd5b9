"""Accounts that create pages as flagged bots do, but carry no flag."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewatch.functions import hour_index

FOLDS = 2
HABITS = ["log_pages", "log_peak", "log_per_hour", "log_hours", "log_domains", "article_share"]


def account_habits(events: DataFrame) -> DataFrame:
    """How each registered account creates pages: how many, in how many hours and
    domains, the most in one hour of one domain, and the share of articles. `flagged`
    is true where any event carries the bot flag.

    Events are counted by hour and domain first, so a very busy account is spread
    over tasks."""
    hours = events.where(F.col("user_id").isNotNull() & F.col("dt").isNotNull()) \
        .groupBy("user_id", hour_index("dt").alias("hour"), "domain") \
        .agg(F.count("*").alias("n"), F.count_if(F.col("page_namespace") == 0).alias("articles"),
             F.coalesce(F.max("user_is_bot"), F.lit(False)).alias("flagged"))
    accounts = hours.groupBy("user_id").agg(
        F.sum("n").alias("pages"), F.max("n").alias("peak"), F.count_distinct("hour").alias("hours"),
        F.count_distinct("domain").alias("domains"), F.sum("articles").alias("articles"), F.max("flagged").alias("flagged"))
    return accounts.select(
        "user_id", "flagged", "pages", "hours", "domains", "peak",
        F.log1p("pages").alias("log_pages"), F.log1p("peak").alias("log_peak"),
        F.log1p(F.col("pages") / F.col("hours")).alias("log_per_hour"), F.log1p("hours").alias("log_hours"),
        F.log1p("domains").alias("log_domains"), (F.col("articles") / F.col("pages")).alias("article_share"))


def bot_scores(habits: DataFrame) -> DataFrame:
    """Adds `score`, from 0 to 1: how likely an account of such habits is flagged. An
    account weighs as much in the fit as it has active hours, since one or two pages
    show no habit.

    Accounts fall into two halves by a hash of their id, and each half is scored by a
    model fitted to the other: no account's own flag, or lack of one, is behind its
    score. The score is null where the other half has no flagged account. `habits`
    is read several times, so it should be stored."""
    fold = F.pmod(F.xxhash64("user_id"), F.lit(FOLDS))
    model = Pipeline(stages=[VectorAssembler(inputCols=HABITS, outputCol="raw"),
                             StandardScaler(inputCol="raw", outputCol="features"),
                             LogisticRegression(labelCol="label", weightCol="hours", regParam=0.01)])
    scored = None
    for k in range(FOLDS):
        others = habits.where(fold != k).withColumn("label", F.col("flagged").cast("double"))
        own = habits.where(fold == k)
        if others.where("flagged").isEmpty():
            part = own.withColumn("score", F.lit(None).cast("double"))
        else:
            part = model.fit(others).transform(own).withColumn("score", vector_to_array("probability")[1])
        part = part.select(*habits.columns, "score")
        scored = part if scored is None else scored.unionByName(part)
    return scored


__all__ = ["account_habits", "bot_scores"]
