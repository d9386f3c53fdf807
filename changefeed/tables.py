"""Reading the feeds as stored tables (one Parquet dataset per table in a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefeed import schemas

TABLE_DDL = {**schemas.ENTITY_DDL, "branches": schemas.BRANCHES_DDL}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; known tables are bound to their declared schema.

    Columns are bound by name and cast to the declared types, so a stored table with
    extra columns or wider types still yields exactly the declared shape. Filters and
    projections applied later reach the Parquet scan.
    """
    df = spark.read.parquet(table_path(folder, name))
    ddl = TABLE_DDL.get(name)
    if ddl is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.struct_type(ddl).fields])


def read_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The accounts, relations and addresses tables of ``folder``."""
    return tuple(read_table(spark, folder, n) for n in ("accounts", "relations", "addresses"))
