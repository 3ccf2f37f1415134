"""Comparing records with the stores that should hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import MESSAGE_FIELDS, RELATIONAL_NAMES

_VALUES = [f for f in MESSAGE_FIELDS if f != "transactionId"]


def _comparable(field: str, column: Column) -> Column:
    """Times count by their whole milliseconds, in whichever way they are stored."""
    return F.unix_millis(column) if field == "transactionDate" else column


def store_states(latest: DataFrame, table: DataFrame, index: DataFrame) -> DataFrame:
    """The latest records that a store lacks or holds with other values.

    ``latest`` has one row per ``transactionId`` with its ``arrival_ts``, ``table`` the
    relational columns, and ``index`` typed documents by ``_id``. Returns
    ``transactionId``, ``arrival_ts``, ``table_state`` and ``index_state``: missing,
    differs or current. Values are compared field by field, and null equals null only.
    """
    expected = F.struct(*[_comparable(f, F.col(f)).alias(f) for f in _VALUES])
    records = latest.select(F.col("transactionId").alias("_id"), "arrival_ts", expected.alias("_expected"))
    rows = table.select(
        F.col("transaction_id").alias("_id"),
        F.struct(*[_comparable(f, F.col(RELATIONAL_NAMES[f])).alias(f) for f in _VALUES]).alias("_row"),
    )
    docs = index.select("_id", F.struct(*_VALUES).alias("_doc"))

    def state(held: str) -> Column:
        same = F.lit(True)
        for f in _VALUES:
            same &= F.col(held)[f].eqNullSafe(F.col("_expected")[f])
        return F.when(F.col(held).isNull(), "missing").when(same, "current").otherwise("differs")

    states = records.join(rows, "_id", "left").join(docs, "_id", "left").select(
        F.col("_id").alias("transactionId"), "arrival_ts", state("_row").alias("table_state"), state("_doc").alias("index_state")
    )
    return states.where((F.col("table_state") != "current") | (F.col("index_state") != "current"))
