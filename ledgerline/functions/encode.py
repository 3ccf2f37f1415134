"""Encoders: decoded rows to documents, wire messages and relational rows.

All conversions are built-in expressions (``to_json``, ``unix_millis``,
``date_format``), evaluated inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import (
    DECODED_OUTPUT,
    DOCUMENT_COLUMNS,
    MESSAGE_FIELDS,
    RELATIONAL_COLUMNS,
    RELATIONAL_NAMES,
    TOPIC,
)

# Text form of the event time in producer messages: microseconds, no zone.
WIRE_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Readable date text written by the first reindex script (Java Date style).
READABLE_DATE_FORMAT = "EEE MMM dd HH:mm:ss zzz yyyy"
# ISO date text to whole seconds written by the dashboard reindex script.
ISO_SECONDS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

_JSON_KEEP_NULLS = {"ignoreNullFields": "false"}


def to_relational(tx: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded rows under the relational table's snake_case column names."""
    keep = keep or []
    return tx.select(
        *keep, *[F.col(f).alias(RELATIONAL_NAMES[f]) for f in _relational_order()]
    )


def _relational_order() -> list[str]:
    back = {v: k for k, v in RELATIONAL_NAMES.items()}
    return [back[c] for c in RELATIONAL_COLUMNS]


def from_relational(rows: DataFrame) -> DataFrame:
    """Relational rows under the camelCase message field names."""
    return rows.select(*[F.col(RELATIONAL_NAMES[f]).alias(f) for f in MESSAGE_FIELDS])


def document_fields(tx: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The twelve document fields typed as the stores hold them: the date as
    integer epoch milliseconds, everything else unchanged; ``_id`` is the
    transaction id."""
    keep = keep or []
    cols = [
        F.unix_millis(F.col(f)).alias(f) if f == "transactionDate" else F.col(f)
        for f in DOCUMENT_COLUMNS
    ]
    return tx.select(*keep, F.col("transactionId").alias("_id"), *cols)


def document_json(docs: DataFrame) -> Column:
    """JSON text of one document (nulls written as null)."""
    return F.to_json(F.struct(*[F.col(f) for f in DOCUMENT_COLUMNS]), _JSON_KEEP_NULLS)


def encode_documents(tx: DataFrame) -> DataFrame:
    """``(partition, offset, _id, _source)`` for each decoded record."""
    docs = document_fields(tx, keep=["partition", "offset"])
    return docs.select("partition", "offset", "_id", document_json(docs).alias("_source"))


def encode_messages(tx: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Producer wire format: key = UTF-8 transaction id, value = UTF-8 JSON of
    the twelve fields with the date as microsecond UTC text without a zone."""
    fields = [
        F.date_format(F.col(f), WIRE_DATE_FORMAT).alias(f) if f == "transactionDate" else F.col(f)
        for f in MESSAGE_FIELDS
    ]
    return tx.select(
        F.lit(topic).alias("topic"),
        F.encode(F.col("transactionId"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*fields), _JSON_KEEP_NULLS), "UTF-8").alias("value"),
    )


def reindex_dates(docs: DataFrame, pattern: str) -> DataFrame:
    """Rewrite ``transactionDate`` (epoch ms) as UTC text in ``pattern``;
    milliseconds are dropped and a null date stays null."""
    return docs.withColumn(
        "transactionDate",
        F.date_format(F.timestamp_millis(F.col("transactionDate")), pattern),
    )


def with_processing_time(df: DataFrame, out: str = "processed_at") -> DataFrame:
    """Stamp each row with the wall-clock time of processing.

    ``current_timestamp`` is fixed per query (per micro-batch in a stream), so
    every row of one run carries the same instant.
    """
    return df.withColumn(out, F.current_timestamp())


__all__ = [
    "DECODED_OUTPUT",
    "document_fields",
    "document_json",
    "encode_documents",
    "encode_messages",
    "from_relational",
    "reindex_dates",
    "to_relational",
    "with_processing_time",
]
