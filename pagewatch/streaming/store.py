"""A keyed table kept as an append-only change log of versioned rows.

Each stored row holds a key and, per value column, the value and the version
(log time, partition, offset) it was written at, null when the write carried
no value. Reading resolves all rows of a key column by column: the value of
the greatest version wins. That is an upsert where a null never overwrites a
stored value, expressed as one aggregate, so:

* writes are appends; a micro-batch written twice (a replay after a failure)
  lands in the same partition and replaces itself;
* every writer numbers its own batches and their order does not matter, so
  batch jobs and streams, also with new checkpoints, can share a table;
* compaction folds the rows into one snapshot that keeps every column's
  version, then commits it by appending a commit row; readers switch from
  (old snapshot + changes) to (new snapshot + newer changes) at that commit.

Layout under the table root: `changes/writer=<w>/batch=<n>/`, `snapshots/v=<n>/` and
`commits/`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewatch.model import VERSION_TYPE


@dataclass(frozen=True)
class TableKind:
    key: tuple[str, ...]
    values: tuple[str, ...]
    key_types: tuple[T.DataType, ...]
    value_types: tuple[T.DataType, ...]
    ts_column: str


PAGES = TableKind(("id", "domain"), ("url", "title", "namespace"),
                  (T.LongType(), T.StringType()), (T.StringType(), T.StringType(), T.IntegerType()), "log_ts")
USERS = TableKind(("id", "timestamp"), ("name", "page_id"),
                  (T.LongType(), T.TimestampType()), (T.StringType(), T.LongType()), "timestamp")
KINDS = {"pages": PAGES, "users": USERS}


def versioned_schema(kind: TableKind) -> T.StructType:
    fields = [T.StructField(k, t) for k, t in zip(kind.key, kind.key_types)]
    for c, t in zip(kind.values, kind.value_types):
        fields += [T.StructField(c, t), T.StructField(f"{c}_ver", VERSION_TYPE)]
    return T.StructType(fields)


def to_versioned(changes: DataFrame, kind: TableKind) -> DataFrame:
    """Change rows (key, values, log position) as versioned rows."""
    ver = F.struct(F.col(kind.ts_column).alias("log_ts"), F.col("log_partition").alias("log_partition"),
                   F.col("log_offset").alias("log_offset"))
    cols: list[Column | str] = list(kind.key)
    for c in kind.values:
        cols += [F.col(c), F.when(F.col(c).isNotNull(), ver).alias(f"{c}_ver")]
    return changes.select(*cols)


def resolve_versioned(rows: DataFrame, kind: TableKind, keep_versions: bool = True) -> DataFrame:
    """Per key and column, the value with the greatest version."""
    aggs = []
    for c in kind.values:
        aggs.append(F.max_by(F.col(c), F.col(f"{c}_ver")).alias(c))
        if keep_versions:
            aggs.append(F.max(f"{c}_ver").alias(f"{c}_ver"))
    return rows.groupBy(*kind.key).agg(*aggs)


class ChangeLogStore:
    """A keyed table (`pages` or `users`) stored as versioned change rows."""

    def __init__(self, spark: SparkSession, root: str, kind: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.kind = KINDS[kind]
        self.schema = versioned_schema(self.kind)

    # paths
    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def snapshots_path(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    # writing
    def append(self, changes: DataFrame, batch_id: int | None = None, resolved: bool = False,
               writer: str = "batch") -> int:
        """Append change rows as one batch of `writer`; rows of the same writer
        and batch id replace each other, so replaying a batch is harmless. Rows
        are resolved per key before writing, which keeps the log small. Returns
        the batch id."""
        if batch_id is None:
            batch_id = self._last_batches().get(writer, -1) + 1
        rows = changes if resolved else to_versioned(changes, self.kind)
        rows = resolve_versioned(rows, self.kind)
        rows.select(*self.schema.names) \
            .withColumns({"writer": F.lit(writer), "batch": F.lit(batch_id).cast("long")}) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("writer", "batch").parquet(self.changes_path)
        return batch_id

    def _read_if_there(self, schema: T.StructType | str, path: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def _read_changes(self) -> DataFrame | None:
        own = [T.StructField("writer", T.StringType()), T.StructField("batch", T.LongType())]
        return self._read_if_there(T.StructType(self.schema.fields + own), self.changes_path)

    def _last_batches(self) -> dict[str, int]:
        """Each writer's highest batch id; there are as many rows as writers."""
        changes = self._read_changes()
        if changes is None:
            return {}
        return {r["writer"]: r["last"] for r in changes.groupBy("writer").agg(F.max("batch").alias("last")).collect()}

    def _committed(self) -> tuple[int | None, dict[str, int]]:
        """The latest snapshot's version and the last batch of each writer in it."""
        commits = self._read_if_there("v long, writer string, last long", self.commits_path)
        v = None if commits is None else commits.agg(F.max("v")).first()[0]
        if v is None:
            return None, {}
        return v, {r["writer"]: r["last"] for r in commits.where(F.col("v") == F.lit(v)).collect()}

    def committed_version(self) -> int | None:
        """The number of the latest committed snapshot, counted from 1."""
        return self._committed()[0]

    # reading
    def versioned_rows(self) -> DataFrame:
        """The committed snapshot plus every change batch newer than it."""
        v, included = self._committed()
        rows = self.spark.createDataFrame([], self.schema) if v is None else self._snapshot(v)
        changes = self._read_changes()
        if changes is None:
            return rows
        for writer, last in included.items():
            changes = changes.where((F.col("writer") != F.lit(writer)) | (F.col("batch") > F.lit(last)))
        changes = changes.select(*self.schema.names)
        return changes if v is None else rows.unionByName(changes)

    def read(self) -> DataFrame:
        """The current table: one row per key with its latest values."""
        return resolve_versioned(self.versioned_rows(), self.kind, keep_versions=False) \
            .select(*self.kind.key, *self.kind.values)

    def lacking(self, changes: DataFrame) -> DataFrame:
        """The rows that the table lacks or holds with another value once `changes` are
        taken in: the versioned rows to append, and `change`, which is `added` or
        `corrected`. Only rows with a key among the changes are looked at."""
        new = resolve_versioned(to_versioned(changes, self.kind), self.kind)
        held = resolve_versioned(self.versioned_rows().join(new.select(*self.kind.key), [*self.kind.key], "left_semi"), self.kind)
        held = held.select(*self.kind.key, F.struct(*[c for c in held.columns if c not in self.kind.key]).alias("held"))
        # a value logged later than the lost one stays
        differs = [~F.col(c).eqNullSafe(F.col(f"held.{c}")) & F.col(c).isNotNull()
                   & (F.col(f"held.{c}_ver").isNull() | (F.col(f"{c}_ver") > F.col(f"held.{c}_ver"))) for c in self.kind.values]
        return new.join(held, [*self.kind.key], "left") \
            .withColumn("change", F.when(F.col("held").isNull(), "added").when(reduce(Column.__or__, differs), "corrected")) \
            .where("change is not null").drop("held")

    def compact(self) -> DataFrame:
        """Fold the snapshot and all change batches into a new snapshot, then
        commit it. Returns the compacted rows (values with their versions)."""
        last = self._last_batches()
        v, included = self._committed()
        if last == included:
            return self.spark.createDataFrame([], self.schema) if v is None else self._snapshot(v)
        compacted, v = resolve_versioned(self.versioned_rows(), self.kind), (v or 0) + 1
        compacted.select(*self.schema.names).withColumn("v", F.lit(v).cast("long")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("v").parquet(self.snapshots_path)
        # one small file makes the snapshot visible to readers in one step
        self.spark.createDataFrame([(v, w, n) for w, n in last.items()], "v long, writer string, last long") \
            .coalesce(1).write.mode("append").parquet(self.commits_path)
        return self._snapshot(v)

    def _snapshot(self, v: int) -> DataFrame:
        snap = self.spark.read.schema(T.StructType(self.schema.fields + [T.StructField("v", T.LongType())])) \
            .parquet(self.snapshots_path)
        return snap.where(F.col("v") == F.lit(v)).select(*self.schema.names)
