"""Stored tables that a stream keeps current, batch by batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


class BatchTable:
    """A table in ``folder`` on shared storage, where the stream's checkpoint lies too.

    Each batch writes its changes as a folder of its own, so a batch that is repeated after
    a stop replaces only that. Every ``compact_every`` batches the whole table is written as
    one, so reading it takes that many folders at most. Subclasses say what a batch changes
    (``_changes``) and which of the rows written so far hold (``_latest``).
    """

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 20) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.compact_every = compact_every

    def _schema(self) -> T.StructType:
        """The columns that batches write."""
        raise NotImplementedError

    def _changes(self, rows: DataFrame, batch: int) -> DataFrame:
        raise NotImplementedError

    def _latest(self, written: DataFrame) -> DataFrame:
        raise NotImplementedError

    def start(self, rows: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Apply the rows of a stream from where the last run stopped."""
        writer = rows.writeStream.foreachBatch(self._apply).option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def _stored(self) -> DataFrame:
        """The rows that hold after the last batch that was applied in full."""
        applied = f"{self.folder}/applied"
        path = self.spark._jvm.org.apache.hadoop.fs.Path(applied)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], self._schema())
        last = self.spark.read.schema("batch long").parquet(applied).agg(F.max("batch")).first()[0]
        return self._latest(self._written(last))

    def _apply(self, rows: DataFrame, batch: int) -> None:
        rows = rows.persist()
        try:
            self._write(self._changes(rows, batch), "changes", batch)
        finally:
            rows.unpersist()
        if (batch + 1) % self.compact_every == 0:
            self._write(self._latest(self._written(batch, whole_before=batch)), "whole", batch)
        done = self.spark.range(1).select(F.lit(batch).cast("long").alias("batch"))
        done.write.mode("overwrite").parquet(f"{self.folder}/applied/of={batch}")

    def _write(self, rows: DataFrame, kind: str, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{kind}/batch={batch}")

    def _written(self, batch: int, whole_before: int | None = None) -> DataFrame:
        """The rows written up to ``batch`` with the batch of each, from the last whole table on.

        ``whole_before`` leaves out a whole table of that batch or later.
        """
        tables = batch + 1 if whole_before is None else whole_before
        whole = tables // self.compact_every * self.compact_every - 1
        folders = [("whole", whole)] * (whole >= 0) + [("changes", number) for number in range(whole + 1, batch + 1)]
        parts = [
            self.spark.read.schema(self._schema()).parquet(f"{self.folder}/{kind}/batch={number}").withColumn("batch", F.lit(number))
            for kind, number in folders
        ]
        return reduce(DataFrame.unionByName, parts)
