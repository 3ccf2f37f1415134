"""Versions of transactions with the time each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.schemas import ARRIVAL_ORDER, RELATIONAL_COLUMNS

_VALUES = [c for c in RELATIONAL_COLUMNS if c != "transaction_id"]


def _changes(rows: DataFrame, keys: list) -> DataFrame:
    """Rows that differ from the one before them among the same ``keys``."""
    window = Window.partitionBy(*keys).orderBy(*ARRIVAL_ORDER)
    before = F.lag(F.struct(*_VALUES)).over(window)
    # The row before is a struct, so null only if there is none.
    return rows.withColumn("_before", before).where(
        F.col("_before").isNull() | ~F.struct(*_VALUES).eqNullSafe(F.col("_before"))
    ).drop("_before")


def versions(rows: DataFrame) -> DataFrame:
    """Every version of each transaction, from ``valid_from`` until before ``valid_to``.

    ``rows`` has the relational columns and the arrival order, which is null for rows
    that a table held before. A row equal to the one before it is a re-send and adds no
    version; a return to older values does. Re-sends are first dropped per hour of
    arrival, so a sale that is sent over and over is spread over many tasks.
    """
    hour = F.date_trunc("hour", F.col("arrival_ts"))
    changed = _changes(_changes(rows.withColumn("_hour", hour), ["transaction_id", "_hour"]).drop("_hour"), ["transaction_id"])
    window = Window.partitionBy("transaction_id").orderBy(*ARRIVAL_ORDER)
    return changed.select(
        "transaction_id",
        F.row_number().over(window).alias("version"),
        *_VALUES,
        F.col("arrival_ts").alias("valid_from"),
        F.lead("arrival_ts").over(window).alias("valid_to"),
    )


def as_of(history: DataFrame, moment: str) -> DataFrame:
    """The transactions table as it stood at a moment (UTC)."""
    at = F.to_timestamp(F.lit(moment))
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    return history.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*RELATIONAL_COLUMNS)
