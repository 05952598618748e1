"""Keyed tables updated by micro-batches, safe to replay after a restart."""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

BATCH = "batch_id"
ATTEMPT = "attempt"
COMMITS = "_commits"
COMMIT_SCHEMA = StructType(
    [
        StructField(BATCH, LongType()),
        StructField(ATTEMPT, StringType()),
        StructField("committed_ns", LongType()),
        StructField("snapshot", BooleanType()),
    ]
)
# Every this many micro-batches a keyed table stores a full snapshot, so reads
# only go back to the last snapshot instead of the first batch.
COMPACT_EVERY = 10


def null_safe_match(left: str, right: str, keys: list[str]) -> Column:
    """Join condition equating ``keys`` of two aliased DataFrames, NULL matching NULL."""
    return reduce(
        lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]
    )


def write_batch(df: DataFrame, path: str, batch_id: int, snapshot: bool = False) -> None:
    """Add ``df`` as micro-batch ``batch_id`` of the batch log at ``path``.

    Every attempt writes a folder of its own, ``<path>/batch_id=<id>/attempt=<uuid>``,
    and only then appends a row to ``<path>/_commits``.  Readers see, per batch,
    the last committed attempt: an attempt cut short by a failure is never
    seen, and a batch replayed after a restart replaces the earlier attempt
    without any file being deleted.
    """
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{path}/{BATCH}={int(batch_id)}/{ATTEMPT}={attempt}")
    commit = [(int(batch_id), attempt, time.time_ns(), bool(snapshot))]
    df.sparkSession.createDataFrame(commit, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{path}/{COMMITS}"
    )


def _commits(spark: SparkSession, path: str) -> dict[int, Row]:
    """The last committed attempt of each micro-batch, by batch id.

    One small row per micro-batch comes to the driver, which then names the folders to
    read.  A plan that read the log itself would lose its cached rows at every commit.
    """
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/{COMMITS}").collect()
    except AnalysisException:
        return {}
    return {c[BATCH]: c for c in sorted(commits, key=lambda c: c["committed_ns"])}


def _read(spark: SparkSession, path: str, schema: StructType, commits: list[Row]) -> DataFrame:
    stored = StructType([*schema.fields, StructField(BATCH, LongType(), True)])
    if not commits:
        return spark.createDataFrame([], stored)
    folders = [f"{path}/{BATCH}={c[BATCH]}/{ATTEMPT}={c[ATTEMPT]}" for c in commits]
    return spark.read.schema(stored).option("basePath", path).parquet(*folders).select(stored.names)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of the committed micro-batches at ``path`` with their ``batch_id``."""
    return _read(spark, path, schema, list(_commits(spark, path).values()))


class KeyedTable:
    """A table holding the latest row per key, stored as upserts per micro-batch.

    Each micro-batch adds the new full rows of the keys it changed as one batch
    of a batch log (see :func:`write_batch`), so a restart neither loses nor
    repeats changes and nothing is ever deleted.  Reading keeps, per key, the
    row of the highest batch id; NULL key values are keys like any other.
    ``read(before=id)`` gives the table as it stood before batch ``id``, which
    is what a replayed batch must merge into.

    Every ``compact_every`` batches the batch holds the whole table instead of
    just its changes and is committed as a snapshot; reads start from the last
    snapshot, so their cost stays proportional to the table plus recent
    changes, not to the whole history.
    """

    def __init__(
        self, path: str, keys: list[str], schema: StructType, compact_every: int = COMPACT_EVERY
    ):
        self.path = path
        self.keys = list(keys)
        self.schema = schema
        self.values = [f.name for f in schema.fields if f.name not in self.keys]
        self.compact_every = compact_every

    def _is_snapshot(self, batch_id: int) -> bool:
        return bool(self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Write the new rows of changed keys as micro-batch ``batch_id``."""
        columns = self.schema.names
        rows = rows.select(columns)
        batch_id = int(batch_id)
        if not self._is_snapshot(batch_id):
            write_batch(rows, self.path, batch_id)
            return
        previous = self.read(rows.sparkSession, before=batch_id).alias("p")
        unchanged = previous.join(
            rows.select(*self.keys).alias("k"), null_safe_match("p", "k", self.keys), "left_anti"
        )
        write_batch(unchanged.select(columns).unionByName(rows), self.path, batch_id, snapshot=True)

    def add(self, delta: DataFrame, batch_id: int) -> DataFrame:
        """Add the counts in ``delta`` to the stored ones as micro-batch ``batch_id``.

        Returns the whole table as it then stands, with ``changed`` telling the keys that are in
        ``delta``; it stays cached until ``unpersist()``.  Stored rows and ``delta`` meet in one
        aggregate, dealt out by the first key, so results per first key need no further shuffle.
        """
        batch_id = int(batch_id)
        stored = self.changes(delta.sparkSession, before=batch_id)
        both = stored.unionByName(delta.withColumn(BATCH, F.lit(None).cast("bigint")))
        is_new = F.col(BATCH).isNull()

        def total(value: str) -> Column:
            before, new = F.max_by(value, BATCH), F.sum(F.when(is_new, F.col(value)))
            return F.coalesce(before + new, before, new).alias(value)

        table = both.repartition(self.keys[0]).groupBy(*self.keys).agg(*map(total, self.values), F.max(is_new).alias("changed"))
        table = table.persist(StorageLevel.MEMORY_AND_DISK)
        snapshot = self._is_snapshot(batch_id)
        rows = table if snapshot else table.where("changed")
        write_batch(rows.select(self.schema.names), self.path, batch_id, snapshot)
        return table

    def changes(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Committed rows with their batch id, from the last snapshot before ``before``."""
        commits = [c for b, c in _commits(spark, self.path).items() if before is None or b < before]
        since = max((c[BATCH] for c in commits if c["snapshot"]), default=0)
        return _read(spark, self.path, self.schema, [c for c in commits if c[BATCH] >= since])

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest row per key, optionally as it stood before batch ``before``.

        Keys are combined with a map-side partial aggregate, so a key changed in
        many batches never gathers its history in one task.
        """
        changes = self.changes(spark, before)
        if not self.values:
            return changes.select(*self.keys).distinct()
        # A key has one row per batch, so all values come from the same row; numbers by
        # themselves, unlike a struct of them, are aggregated without sorting.
        return changes.groupBy(*self.keys).agg(*[F.max_by(v, BATCH).alias(v) for v in self.values])


def add_counts(previous: DataFrame, delta: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """New totals of the keys in ``delta``: their previous totals plus the delta.

    ``previous`` and ``delta`` share ``keys`` and the additive columns ``sums``;
    keys seen for the first time start from zero.
    """
    touched = previous.alias("p").join(
        delta.select(*keys).alias("d"), null_safe_match("p", "d", keys), "left_semi"
    )
    both = touched.select(*keys, *sums).unionByName(delta.select(*keys, *sums))
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
