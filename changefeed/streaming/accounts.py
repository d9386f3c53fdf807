"""The consumer's side of the change topic: a table of open accounts, kept current by change records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefeed import schemas
from changefeed.operators.accounts import ACCOUNT_ATTRIBUTES
from changefeed.operators.states import DELETE
from changefeed.streaming.batches import BatchTable

#: What a change record looks like on arrival.
CHANGES = "load_date date, key string, operation string, payload string"
_PAYLOAD = T.StructType([schemas.CONTRACT_PAYLOAD[name] for name in ACCOUNT_ATTRIBUTES])


def _title(tag: str) -> Column:
    lines = F.filter("contractTitle.value", lambda line: line["contractTitleLineType"] == tag)
    return F.get(lines, F.lit(0))["contractTitleLine"]


class OpenAccounts(BatchTable):
    """Open accounts by the changes (load_date, key, operation, payload) that have arrived.

    For each account the table keeps its last change and, of each attribute, the latest
    value with its day. The later day always wins, so changes may arrive in any order and
    more than once. Of a closed account only the days stay, to tell late changes from a new
    opening; its values are gone. Changes without a key are left out.
    """

    def _schema(self) -> T.StructType:
        dated = [(name, _PAYLOAD[name].dataType["newValue"].dataType) for name in ACCOUNT_ATTRIBUTES]
        columns = [T.StructField(name, T.StructType([T.StructField("day", T.DateType()), T.StructField("value", kind)])) for name, kind in dated]
        last = T.StructType([T.StructField("day", T.DateType()), T.StructField("operation", T.StringType())])
        return T.StructType([T.StructField("key", T.StringType()), T.StructField("last", last), *columns])

    def _changes(self, rows: DataFrame, batch: int) -> DataFrame:
        read = rows.where("key IS NOT NULL").withColumn("payload", F.from_json("payload", _PAYLOAD))
        values = [
            F.when(F.col(f"payload.{name}").isNotNull(), F.struct(F.col("load_date").alias("day"), F.col(f"payload.{name}.newValue").alias("value"))).alias(name)
            for name in ACCOUNT_ATTRIBUTES
        ]
        return self._latest(read.select("key", F.struct(F.col("load_date").alias("day"), "operation").alias("last"), *values))

    def _latest(self, written: DataFrame) -> DataFrame:
        return written.groupBy("key").agg(*[F.max(name).alias(name) for name in ("last", *ACCOUNT_ATTRIBUTES)])

    def table(self) -> DataFrame:
        """The open accounts after the last batch that was applied in full, with the day of their last change."""
        return self._stored().where(F.col("last.operation") != DELETE).select(
            F.col("key").alias("account_id"), F.col("last.day").alias("changed_on"), F.col("sourceSystemIdentifier.value").alias("source_sys"),
            F.col("contractStartDateTime.value").alias("account_start_date"), _title("lgl_ttl_ln_1").alias("legal_title_1"),
            _title("lgl_ttl_ln_2").alias("legal_title_2"), F.col("taxIdentifier.value.taxIdType").alias("tax_id_type"),
            F.col("taxIdentifier.value.taxId").alias("tax_id"), F.col("contractBranchCode.value").alias("branch_code"), F.col("contractCountry.value").alias("country"),
        )
