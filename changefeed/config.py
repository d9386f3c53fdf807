"""Session settings for running the jobs at scale, and shared scratch folders.

The jobs never start or configure a session themselves; the caller owns it.
``SCALE_SETTINGS`` lists what the jobs assume, for ``spark-submit --conf`` or a
session builder.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans on measured sizes: it
# coalesces small shuffle partitions and turns a join into a broadcast only when the
# measured side is under the broadcast threshold. Its skew-join splitting is a second line
# of defence; hot keys are spread by the jobs themselves (``operators.skew``), because
# skew measured in compressed shuffle bytes can stay hidden.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Jobs that must write intermediate data (staged files, cut lineage, streaming
    progress) put it under this folder, never on a machine-local path. Only a session that
    runs inside one process may leave the setting out: it gets a fresh temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.match(r"local($|\[)", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="changefeed-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``purpose``."""
    return f"{checkpoint_root(spark)}/changefeed-{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` under the checkpoint root and read it back.

    This cuts the lineage of intermediate results that several later steps read, and
    survives the loss of executors. ``compression`` is Parquet's; by default the session's.
    """
    spark = df.sparkSession
    return _written(df, scratch_folder(spark, purpose), compression)


def _written(df: DataFrame, folder: str, compression: str | None = None) -> DataFrame:
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are removed when the block ends.

    What the block returns must not read them any more, so it has to be ``stored`` itself.
    """
    folder = scratch_folder(spark, "temporary")
    try:
        yield lambda df, purpose: _written(df, f"{folder}/{purpose}-{uuid.uuid4().hex}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
