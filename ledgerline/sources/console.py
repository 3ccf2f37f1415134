"""Printing records for people who watch a running job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_records(rows: DataFrame) -> int:
    """Print every row as JSON on the standard output of the executor that holds
    it; returns how many were printed. Nothing is gathered on the driver."""
    printed = rows.sparkSession.sparkContext.accumulator(0)

    def show(part) -> None:
        count = 0
        for row in part:
            print(row[0])
            count += 1
        printed.add(count)

    rows.select(F.to_json(F.struct("*"))).foreachPartition(show)
    return printed.value
