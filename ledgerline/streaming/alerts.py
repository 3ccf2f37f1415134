"""Alerts on unusual sales while they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.decode import ACCEPTED_TRANSACTIONS_SQL, accepted_rows
from ledgerline.operators.latest import keep_first
from ledgerline.operators.unusual import SPENDER, unusual_sales
from ledgerline.plans.common import table_path
from ledgerline.session import work_folder
from ledgerline.sources.tables import BatchTable, write_once
from ledgerline.sources.topic import TopicStream
from ledgerline.streaming.jobs import DECODED_SCHEMA, decoded_stream

UNUSUAL_SALES_SQL = f"""
WITH sales AS (
    SELECT "partition", "offset", arrival_ts, "transactionId", "customerId", currency, "totalCost"
    FROM ({ACCEPTED_TRANSACTIONS_SQL})
    QUALIFY row_number() OVER (PARTITION BY "transactionId" ORDER BY arrival_ts, "partition", "offset") = 1
), known AS (
    SELECT *, count(*) OVER earlier AS earlier_sales, avg("totalCost") OVER earlier AS usual_amount,
           stddev_samp("totalCost") OVER earlier AS spread
    FROM sales WHERE "customerId" IS NOT NULL AND currency IS NOT NULL
    WINDOW earlier AS (PARTITION BY "customerId", currency ORDER BY arrival_ts, "partition", "offset"
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (spread) FROM known WHERE earlier_sales >= 10 AND "totalCost" > usual_amount + 3 * spread
"""

SALES_SCHEMA = T.StructType([DECODED_SCHEMA[c] for c in ("partition", "offset", "arrival_ts", "transactionId", *SPENDER, "totalCost")])
ALERTS_SCHEMA = T.StructType(
    [*SALES_SCHEMA.fields, T.StructField("earlier_sales", T.LongType()), T.StructField("usual_amount", T.DoubleType())]
)


def unusual_sales_job(
    spark: SparkSession, source: TopicStream, root: str, available_now: bool = True
) -> tuple[StreamingQuery, BatchTable]:
    """Start the alerts under the folder ``root``; returns the query and the alerts table.

    A sale is the first record of its transaction, so a record that arrived earlier than
    those of former batches can change which sales are unusual. Each batch therefore
    judges anew all sales of the customers it touches, and alerts that no longer hold
    leave the table. A batch that is delivered again leaves the same table.
    """
    records = BatchTable(spark, f"{root}/records", SALES_SCHEMA)
    alerts = BatchTable(spark, f"{root}/alerts", ALERTS_SCHEMA, ["transactionId"])
    records.create()
    alerts.create()

    def write(batch: DataFrame, batch_id: int) -> None:
        records.write(batch, batch_id)
        ids = records.read(["transactionId"], since=batch_id).distinct()
        touched = records.read().join(ids, "transactionId", "left_semi").select(*SPENDER).dropna().distinct()
        touched = write_once(touched, work_folder(spark, "touched-customers"))
        # All records of the customers' transactions, since another customer's may be the first.
        sales = keep_first(records.read(), ["transactionId"]).join(touched, SPENDER, "left_semi")
        unusual = write_once(unusual_sales(write_once(sales, work_folder(spark, "their-sales"))), work_folder(spark, "unusual-sales"))
        former = alerts.read(before=batch_id).join(touched, SPENDER, "left_semi")
        alerts.write(unusual, batch_id, removed=former.join(unusual, "transactionId", "left_anti"))

    stream = accepted_rows(decoded_stream(spark, source)).select(*SALES_SCHEMA.names)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), alerts


def stream_unusual_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts after everything on the topic."""
    query, alerts = unusual_sales_job(spark, TopicStream(table_path(data_dir, "txn_messages")), work_folder(spark, "unusual-sales"))
    query.awaitTermination()
    return alerts.read()
