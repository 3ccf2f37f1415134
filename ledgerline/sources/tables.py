"""Tables that streams write to: Parquet by batch, and upserts into databases.

A ``BatchTable`` is a Parquet table partitioned by the micro-batch that wrote each
row. A batch replaces its own partition (dynamic partition overwrite), so one that
is delivered again after a crash leaves the same table. With ``keys`` the table has
one row per key, which readers get by one aggregation over all batches: the row with
the greatest order wins, and among equal orders that of the later batch.

Rows may carry order columns (for example arrival time, partition, offset), so
batches that arrive out of order still leave each key at its last version. Rows
without order values, such as those a table starts with, lose to any ordered row.

A keyed table also takes a batch in many small flushes from the executors
(``write_in_flushes``), each visible as soon as it is written.

Readers do more work the more batches there are. Between runs, ``copy_to`` writes
the table as it stands to a new folder, where it starts again from one partition.

A ``DatabaseTable`` takes the same writes in PostgreSQL (``ON CONFLICT``) or
MySQL (``ON DUPLICATE KEY UPDATE``): ``upsert_jdbc`` runs the statement per
partition with a DB-API connection factory, in chunks with retries.
"""

from __future__ import annotations

import sys
import time
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.latest import keep_last
from ledgerline.sources import fs

_BATCH = "_batch"
# The partition of the rows a table starts with, before any batch.
_FIRST_ROWS = -1
# Marks a row whose key has left a keyed table.
_REMOVED = "_removed"

# The partition writer runs in Python workers; ship it by value so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlushFailed(RuntimeError):
    """A flush failed after all its retries."""


def _in_flushes(batches: Iterator[pa.RecordBatch], max_rows: int, interval: float) -> Iterator[pa.Table]:
    """The rows in tables of at most ``max_rows``, or what ``interval`` seconds of gathering gave."""
    waiting, n, started = [], 0, time.monotonic()
    for batch in batches:
        while batch.num_rows:
            waiting.append(batch.slice(0, max_rows - n))
            n += waiting[-1].num_rows
            batch = batch.slice(waiting[-1].num_rows)
            if n == max_rows or time.monotonic() - started >= interval:
                yield pa.Table.from_batches(waiting)
                waiting, n, started = [], 0, time.monotonic()
    if waiting:
        yield pa.Table.from_batches(waiting)


class BatchTable:
    """A Parquet table partitioned by batch; one row per key if it has ``keys``."""

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str] = (), order: Sequence[str] = ()
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.order = list(order)

    def create(self, initial: DataFrame | None = None) -> bool:
        """Create the table, empty or from ``initial``, unless it holds a batch
        already; False if it does."""
        fs.make_folder(self.spark, self.root)
        if any(name.startswith(f"{_BATCH}=") for name in fs.list_names(self.spark, self.root)):
            return False
        if initial is not None:
            self.write(initial, _FIRST_ROWS)
        return True

    def write(self, rows: DataFrame, batch_id: int, removed: DataFrame | None = None) -> None:
        """Make ``rows`` the content of batch ``batch_id``. Keys in ``removed`` leave the
        table until a later batch brings them back; only a keyed table without order
        columns takes them."""
        rows = _conform(rows, self.schema)
        if removed is not None:
            if not self.keys or self.order:
                raise ValueError("rows can only be removed by key, from a table without order columns")
            others = {f: F.lit(None) for f in self.schema.fieldNames() if f not in self.keys}
            gone = _conform(removed.select(*self.keys).withColumns(others), self.schema)
            rows = rows.withColumn(_REMOVED, F.lit(False)).unionByName(gone.withColumn(_REMOVED, F.lit(True)))
        rows = rows.withColumn(_BATCH, F.lit(batch_id).cast("long"))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(_BATCH).parquet(self.root)

    def write_in_flushes(
        self,
        rows: DataFrame,
        batch_id: int,
        max_rows: int = 1000,
        interval: float = 0.2,
        retries: int = 3,
        before_write: Callable[[int, int, int], None] | None = None,
    ) -> None:
        """Add ``rows`` to batch ``batch_id`` in flushes of at most ``max_rows`` rows or
        ``interval`` seconds of gathering, each one Parquet file. All partitions flush at
        the same time. A flush that fails is retried up to ``retries`` times; after that
        ``FlushFailed`` is raised.

        Flushes may repeat after a crash, so the table needs keys: a row that is there
        twice counts once. ``before_write`` is called on the executor with the partition,
        the number of the flush in it and the attempt.
        """
        if not self.keys:
            raise ValueError("only a table with keys can take flushes, as they may repeat")
        folder = f"{self.root}/{_BATCH}={batch_id}"

        def flush_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, error = TaskContext.get().partitionId(), None
            files, place = FileSystem.from_uri(folder)
            for number, flush in enumerate(_in_flushes(batches, max_rows, interval)):
                for attempt in range(retries + 1):
                    try:
                        if before_write is not None:
                            before_write(part, number, attempt)
                        files.create_dir(place)
                        name = f"flush-{part:05d}-{number:06d}-{uuid.uuid4().hex}.parquet"
                        # Readers pass over names that begin with a dot.
                        pq.write_table(flush, f"{place}/.{name}", filesystem=files)
                        files.move(f"{place}/.{name}", f"{place}/{name}")
                        break
                    except Exception as exc:
                        if attempt == retries:
                            error = f"{type(exc).__name__}: {exc}"
                        else:
                            time.sleep(min(0.05 * 2**attempt, 1.0))
                if error:
                    break
            # A row, not an exception: Spark would run the task, and all its retries, again.
            yield pa.RecordBatch.from_arrays([pa.array([error], pa.string())], ["error"])

        error = _conform(rows, self.schema).mapInArrow(flush_all, "error string").agg(F.max("error")).first()[0]
        if error is not None:
            raise FlushFailed(f"batch {batch_id} failed after {retries} retries: {error}")

    def read(
        self, columns: Sequence[str] | None = None, before: int | None = None, since: int | None = None
    ) -> DataFrame:
        """The table after all batches, or as it stood ``before`` one, or only what came
        ``since`` one. With ``columns``, only these, the keys and the order columns are
        scanned."""
        columns = list(columns or self.schema.fieldNames())
        marks = [T.StructField(_REMOVED, T.BooleanType()), T.StructField(_BATCH, T.LongType())]
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, *marks])).parquet(self.root)
        if before is not None:
            rows = rows.where(F.col(_BATCH) < before)
        if since is not None:
            rows = rows.where(F.col(_BATCH) >= since)
        if not self.keys:
            return rows.select(*columns)
        order = [*self.order, _BATCH]
        needed = dict.fromkeys([*self.keys, *columns, _REMOVED, *order])
        last = keep_last(rows.select(*needed), self.keys, order)
        return last.where(~F.coalesce(_REMOVED, F.lit(False))).select(*columns)

    def copy_to(self, root: str) -> BatchTable:
        """A new table in the folder ``root`` that starts from this one's rows."""
        copy = BatchTable(self.spark, root, self.schema, self.keys, self.order)
        if not copy.create(self.read()):
            raise FileExistsError(f"{root} holds a table already")
        return copy


def write_once(rows: DataFrame, folder: str) -> DataFrame:
    """Write a whole table to a new folder and read it back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _times_as_text(rows: DataFrame) -> DataFrame:
    """Dates and times as text in the session's time zone, not in that of each worker."""
    text = {
        f.name: F.date_format(f.name, "yyyy-MM-dd HH:mm:ss.SSS") if f.dataType == T.TimestampType() else F.col(f.name).cast("string")
        for f in rows.schema.fields
        if f.dataType in (T.TimestampType(), T.DateType())
    }
    return rows.withColumns(text) if text else rows


# -- JDBC ------------------------------------------------------------------

def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Every row of a database table. With a numeric ``partition_column`` and
    its bounds the read is split into ``num_partitions`` parallel range
    queries; filters and column selections are pushed into the queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    return reader.load()


_SQL_TYPES = {
    "string": "VARCHAR(255)",
    "double": "DOUBLE PRECISION",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "date": "DATE",
    "timestamp": "TIMESTAMP(3)",
}
_MYSQL_TYPES = dict(_SQL_TYPES, double="DOUBLE", timestamp="DATETIME(3)")


def create_table_statement(
    table: str, schema: T.StructType, keys: Sequence[str], dialect: str = "postgres"
) -> str:
    """``CREATE TABLE IF NOT EXISTS`` DDL derived from a Spark schema.

    Timestamps keep milliseconds in both dialects (MySQL's plain TIMESTAMP
    would cut them to seconds).
    """
    types = _MYSQL_TYPES if dialect == "mysql" else _SQL_TYPES
    cols = [f"{f.name} {types[f.dataType.simpleString()]}" for f in schema.fields]
    cols.append(f"PRIMARY KEY ({', '.join(keys)})")
    return f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(cols)})"


def upsert_statement(
    table: str, columns: Sequence[str], keys: Sequence[str], dialect: str = "postgres", version: str | None = None
) -> str:
    """Parameterised insert-or-replace of all non-key columns. With a ``version``
    column a stored row gives way only to an equal or greater version; one
    without a version gives way to any."""
    columns = list(columns)
    marks = ", ".join(["%s"] * len(columns))
    head = f"INSERT INTO {table} ({', '.join(columns)}) VALUES ({marks})"
    others = [c for c in columns if c not in keys]
    if dialect == "mysql":
        new = "VALUES({0})"
        if version:
            # Assignments run from left to right, so the version changes last.
            others = [c for c in others if c != version] + [version]
            new = f"IF({version} IS NULL OR {version} <= VALUES({version}), VALUES({{0}}), {{0}})"
        sets = ", ".join(f"{c} = {new.format(c)}" for c in others)
        return f"{head} ON DUPLICATE KEY UPDATE {sets}"
    sets = ", ".join(f"{c} = EXCLUDED.{c}" for c in others)
    newer = f" WHERE {table}.{version} IS NULL OR {table}.{version} <= EXCLUDED.{version}" if version else ""
    return f"{head} ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {sets}{newer}"


def write_partition_in_flushes(
    rows,
    connect: Callable[[], object],
    statement: str,
    columns: Sequence[str],
    batch_size: int = 1000,
    flush_interval: float = 0.2,
    retries: int = 3,
    sleep: Callable[[float], None] = time.sleep,
) -> int:
    """Send one partition's rows in flushes of at most ``batch_size`` rows or
    ``flush_interval`` seconds of gathering, each retried up to ``retries``
    times before the error propagates (failing the task, then the query).

    Every statement is an upsert of absolute values, so a retried or replayed
    flush leaves the same table. Returns the number of rows written.
    """
    conn = connect()
    written = 0
    try:
        buf: list[tuple] = []
        started = time.monotonic()

        def flush(chunk: list[tuple]) -> None:
            attempt = 0
            while True:
                try:
                    cur = conn.cursor()
                    cur.executemany(statement, chunk)
                    conn.commit()
                    return
                except Exception:
                    attempt += 1
                    try:
                        conn.rollback()
                    except Exception:
                        pass
                    if attempt > retries:
                        raise
                    sleep(min(0.05 * 2**attempt, 1.0))

        for row in rows:
            buf.append(tuple(row[c] for c in columns))
            if len(buf) >= batch_size or time.monotonic() - started >= flush_interval:
                flush(buf)
                written += len(buf)
                buf = []
                started = time.monotonic()
        if buf:
            flush(buf)
            written += len(buf)
    finally:
        close = getattr(conn, "close", None)
        if close:
            close()
    return written


def upsert_jdbc(
    df: DataFrame,
    connect: Callable[[], object],
    table: str,
    keys: Sequence[str],
    dialect: str = "postgres",
    batch_size: int = 1000,
    flush_interval: float = 0.2,
    retries: int = 3,
    order: Sequence[str] = (),
    partitions: int | None = None,
    version: str | None = None,
) -> None:
    """Upsert ``df`` into a database table from the executors.

    Rows are first reduced to the last one per key (by ``order``) so one
    statement batch never holds a key twice, then hash-partitioned by key so
    concurrent writers never touch the same key.
    """
    columns = [c for c in df.columns if c not in order]
    rows = keep_last(df, keys, order) if order else df
    rows = rows.select(*columns)
    rows = rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys)
    statement = upsert_statement(table, columns, keys, dialect, version)

    def run(it):
        write_partition_in_flushes(
            it, connect, statement, columns, batch_size, flush_interval, retries
        )

    rows.foreachPartition(run)


class DatabaseTable:
    """A database table that takes the writes of a keyed ``BatchTable``.

    ``connect`` opens a DB-API connection with ``%s`` parameters; it runs on the
    executors, and once on the driver to create the table. With ``order`` columns
    the table holds each row's arrival in a ``version`` column, so a batch that
    comes late cannot replace a newer row. ``writers`` bounds the connections.
    """

    def __init__(
        self,
        connect: Callable[[], object],
        name: str,
        schema: T.StructType,
        keys: Sequence[str],
        dialect: str = "postgres",
        order: Sequence[str] = (),
        writers: int = 8,
    ):
        self.connect = connect
        self.name = name
        self.schema = schema
        self.keys = list(keys)
        self.dialect = dialect
        self.order = list(order)
        self.writers = writers

    def create(self, initial: DataFrame | None = None) -> None:
        """Create the table if it is missing, and add the ``initial`` rows."""
        fields = [f for f in self.schema.fields if f.name not in self.order]
        if self.order:
            fields.append(T.StructField("version", T.StringType()))
        conn = self.connect()
        try:
            conn.cursor().execute(create_table_statement(self.name, T.StructType(fields), self.keys, self.dialect))
            conn.commit()
        finally:
            conn.close()
        if initial is not None:
            self.write(initial)

    def write(self, rows: DataFrame, batch_id: int | None = None, removed: DataFrame | None = None) -> None:
        """Upsert the last row per key of ``rows``, then delete the keys in ``removed``;
        repeating a batch is harmless."""
        rows = keep_last(_conform(rows, self.schema), self.keys, self.order or self.keys)
        if self.order:
            # Fixed width, so that text sorts as the arrival order does.
            time, *places = self.order
            parts = [F.unix_micros(time), *[F.col(c).cast("long") for c in places]]
            version = F.format_string("-".join(["%020d"] * len(parts)), *parts)
            rows = rows.withColumn("version", F.when(F.col(time).isNotNull(), version)).drop(*self.order)
        upsert_jdbc(
            _times_as_text(rows), self.connect, self.name, self.keys, self.dialect,
            partitions=self.writers, version="version" if self.order else None,
        )
        if removed is not None:
            connect, keys = self.connect, self.keys
            statement = f"DELETE FROM {self.name} WHERE {' AND '.join(f'{k} = %s' for k in keys)}"
            _times_as_text(removed.select(*keys)).repartition(self.writers, *keys).foreachPartition(
                lambda rows: write_partition_in_flushes(rows, connect, statement, keys)
            )

    def read(self, spark: SparkSession, parts: int | None = None) -> DataFrame:
        """The whole table, without the version column, read over as many connections as
        there are ``writers`` (or ``parts``), each taking a range of the first key column."""
        columns = [f.name for f in self.schema.fields if f.name not in self.order]
        key, parts = self.keys[0], parts or self.writers
        conn = self.connect()
        try:
            cur = conn.cursor()
            cur.execute(f"SELECT COUNT(*) FROM {self.name}")
            rows = cur.fetchone()[0]
            limits = []
            for place in sorted({i * rows // parts for i in range(1, parts)} - {0}):
                cur.execute(f"SELECT {key} FROM {self.name} ORDER BY {key} LIMIT 1 OFFSET {place}")
                limits.append(str(cur.fetchone()[0]))
        finally:
            conn.close()
        limits = list(dict.fromkeys(limits))
        ranges = spark.createDataFrame(list(zip([None, *limits], [*limits, None])), "low string, high string")
        connect, name = self.connect, self.name

        def fetch(batches):
            for low, high in ((r["low"], r["high"]) for batch in batches for r in batch.to_pylist()):
                limits = [(f"{key} >= %s", low), (f"{key} < %s", high)]
                where = " AND ".join(test for test, value in limits if value is not None)
                conn = connect()
                try:
                    cur = conn.cursor()
                    statement = f"SELECT {', '.join(columns)} FROM {name}" + (f" WHERE {where}" if where else "")
                    cur.execute(statement, [value for _, value in limits if value is not None])
                    while rows := cur.fetchmany(10_000):
                        texts = [pa.array([None if v is None else str(v) for v in c], pa.string()) for c in zip(*rows)]
                        yield pa.RecordBatch.from_arrays(texts, columns)
                finally:
                    conn.close()

        texts = ranges.repartition(len(limits) + 1).mapInArrow(fetch, ", ".join(f"{c} string" for c in columns))
        return texts.select(*[F.col(c).cast(self.schema[c].dataType).alias(c) for c in columns])


def read_table(spark: SparkSession, table: BatchTable | DatabaseTable) -> DataFrame:
    """All rows of a table, wherever it is."""
    return table.read(spark) if isinstance(table, DatabaseTable) else table.read()
