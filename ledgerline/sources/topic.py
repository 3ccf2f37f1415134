"""The transaction topic as a batch or streaming DataFrame.

With ``servers`` the topic is read from Kafka (the ``kafka`` source must be on
the classpath). Without it, ``path`` names Parquet files holding Kafka's record
columns, the offline stand-in for the topic; a stream over that folder picks up
new files as they land, like new offsets on a topic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import MESSAGE_SCHEMA, TOPIC
from ledgerline.sources import fs

_KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def read_topic(
    spark: SparkSession,
    path: str | None = None,
    topic: str = TOPIC,
    servers: str | None = None,
    starting_offsets: str = "earliest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Every record of ``topic`` with the fixed record schema, never inferred."""
    if servers:
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .option("endingOffsets", "latest")
        )
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load().select(*_KAFKA_COLUMNS)
    if path is None:
        raise ValueError("read_topic needs a Kafka servers string or a path")
    return (
        spark.read.schema(MESSAGE_SCHEMA)
        .parquet(path)
        .where(F.col("topic") == topic)
        .select(*_KAFKA_COLUMNS)
    )


@dataclass(frozen=True)
class TopicStream:
    """Where a stream reads the topic, and how much of it in one micro-batch.

    ``options`` go to the Kafka source as they are (security, group id prefix).
    The limits keep the first batch of a long topic as small as later ones.
    """

    path: str | None = None
    servers: str | None = None
    topic: str = TOPIC
    starting_offsets: str = "earliest"
    options: dict[str, str] = field(default_factory=dict)
    files_per_batch: int = 1000
    records_per_batch: int = 50_000_000


def read_topic_stream(spark: SparkSession, source: TopicStream) -> DataFrame:
    """The topic as a streaming DataFrame with Kafka's record columns."""
    if source.servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.servers)
            .option("subscribe", source.topic)
            .option("startingOffsets", source.starting_offsets)
            .option("maxOffsetsPerTrigger", str(source.records_per_batch))
        )
        return reader.options(**source.options).load().select(*_KAFKA_COLUMNS)
    if source.path is None:
        raise ValueError("read_topic_stream needs a Kafka servers string or a path")
    path = source.path
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", str(source.files_per_batch))
    if fs.is_file(spark, path):
        # A stream source watches a folder: watch the file's folder for it.
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path).where(F.col("topic") == source.topic).select(*_KAFKA_COLUMNS)


def write_topic(
    messages: DataFrame,
    path: str | None = None,
    servers: str | None = None,
    topic: str = TOPIC,
    options: dict[str, str] | None = None,
) -> None:
    """Publish ``(key, value)`` messages to the topic.

    To Kafka when ``servers`` is given; otherwise appended as Parquet files of
    ``(topic, key, value)`` at ``path``, which the offline topic readers accept
    once partition, offset and timestamp are assigned by the broker.
    """
    out = messages.select("key", "value").withColumn("topic", F.lit(topic))
    if servers:
        (
            out.write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .options(**(options or {}))
            .save()
        )
        return
    if path is None:
        raise ValueError("write_topic needs a Kafka servers string or a path")
    out.write.mode("append").parquet(path)
