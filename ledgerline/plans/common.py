"""Loading the tables a job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.decode import accepted_rows, decode_messages
from ledgerline.schemas import RELATIONAL_SCHEMA
from ledgerline.session import prepare_session
from ledgerline.sources.topic import read_topic


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.parquet(table_path(data_dir, name))


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's records with the fixed record schema."""
    prepare_session(spark)
    return read_topic(spark, table_path(data_dir, "txn_messages"))


def decoded(spark: SparkSession, data_dir: str, keep_raw: bool = True) -> DataFrame:
    """Every topic record decoded, with its rejection reason."""
    return decode_messages(messages(spark, data_dir), keep_raw)


def accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_rows(decoded(spark, data_dir, keep_raw=False))


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relational transactions table with its declared schema."""
    prepare_session(spark)
    return spark.read.schema(RELATIONAL_SCHEMA).parquet(table_path(data_dir, "txn_store"))
