"""Idempotent micro-batch stores on plain Parquet.

Parquet has no MERGE, so a keyed table is kept as an append-only set of
versions: each micro-batch writes its rows under ``batch_id=<n>`` (plus any
partition columns) with dynamic partition overwrite.  Replaying batch ``n``
rewrites the same folders and nothing else, so a restart neither loses nor
duplicates rows.  Reading resolves every key to one version with a
``max_by``/``min_by`` aggregation; :meth:`BatchStore.compact` writes that
resolved view to a new path.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
COMPACTED = -1


def by_folder(df: DataFrame, partition_by: tuple[str, ...] | list[str]) -> DataFrame:
    """Send the rows of each output folder to one task before a partitioned write.

    Without it every task writes a small file into every folder it has rows
    for.  The ``rebalance`` hint hash-partitions on the folder columns and lets
    AQE split an oversized folder over several tasks and merge small ones.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


class BatchStore:
    """A Parquet table written one micro-batch at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: tuple[str, ...] = (), sort_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        # Rows are sorted by these columns inside each file, so that range
        # filters on them skip Parquet row groups by their min/max statistics.
        self.sort_by = tuple(sort_by)
        names = {f.name for f in schema.fields}
        missing = [c for c in self.partition_by if c not in names]
        if missing:
            raise ValueError(f"partition columns not in schema: {missing}")
        self._full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the output of ``batch_id``, replacing a previous attempt."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        out = by_folder(df.select(*cols, F.lit(batch_id).cast("long").alias(BATCH_COLUMN)), self.partition_by)
        if self.sort_by:
            out = out.sortWithinPartitions(*self.partition_by, *self.sort_by)
        (out.write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*self.partition_by, BATCH_COLUMN)
           .parquet(self.path))

    def read(self, before_batch: int | None = None, where: Column | None = None) -> DataFrame:
        """All stored versions (with ``batch_id``), optionally only batches before one.

        Filters on partition columns and ``batch_id`` prune folders.
        """
        try:
            df = self.spark.read.schema(self._full).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            df = self.spark.createDataFrame([], self._full)
        if before_batch is not None:
            df = df.where(F.col(BATCH_COLUMN) < F.lit(before_batch))
        if where is not None:
            df = df.where(where)
        return df

    def resolve(self, keys: list[str], version: list[str], latest: bool = True,
                df: DataFrame | None = None) -> DataFrame:
        """One row per key: the version with the greatest (or smallest) ``version`` columns."""
        df = self.read() if df is None else df
        payload = F.struct(*[F.col(f.name) for f in self._full.fields if f.name not in keys])
        order = F.struct(*[F.col(c) for c in version])
        pick = F.max_by(payload, order) if latest else F.min_by(payload, order)
        return df.groupBy(*keys).agg(pick.alias("_v")).select(*keys, "_v.*")

    def compact(self, keys: list[str], version: list[str], target: str, latest: bool = True) -> None:
        """Write the resolved view to ``target`` (a new path), laid out as a store.

        Its rows belong to the batch ``COMPACTED``, which comes before all others,
        so a job that goes on with the new store sees them in its next batch.
        """
        resolved = self.resolve(keys, version, latest)
        BatchStore(self.spark, target, self.schema, self.partition_by, self.sort_by).write(resolved, COMPACTED)
