"""Cutting a job into steps whose results outlive the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_folder

# A word is a run of characters other than space and tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Longs in the bitmap that parts rows by key: 2 MiB.
PARTING_WORDS = 1 << 18


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the shared work folder and read them back, so that
    later steps neither repeat it nor depend on the executors that ran it."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def membership_bits(keys: DataFrame, words: int) -> DataFrame:
    """One row with a bitmap of `words` longs in which the bit of every key is
    set (``keys`` has one column, ``key``, a 64-bit hash). Its size is fixed, so
    it can go to every task; a set bit means that a key may be present."""
    slot = F.pmod("key", F.lit(words * 64))
    bits = keys.select(
        F.floor(slot / 64).cast("int").alias("word"),
        F.expr(f"shiftleft(1L, cast(pmod(pmod(key, {words * 64}L), 64) as int))").alias("bits"),
    )
    empty = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    dense = bits.union(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return dense.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).getField("bits").alias("bits"))


def may_contain(bits, key, words: int):
    """Whether the key's bit is set in the bitmap column."""
    slot = F.pmod(key, F.lit(words * 64))
    word = F.get(bits, F.floor(slot / 64).cast("int"))
    return F.getbit(word, F.pmod(slot, F.lit(64)).cast("int")) == 1


def part_by_key(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may occur in ``keys``, and those whose
    key does not. Only the first part has to meet ``keys`` in a join, so the texts of
    the others need no shuffle. From some ten million keys on, ever fewer rows are spared."""
    hashes = keys.select(F.xxhash64(key).alias("key"))
    bits = stored(membership_bits(hashes, PARTING_WORDS), "key-bitmap")
    found = may_contain(bits.scalar(), F.xxhash64(key), PARTING_WORDS)
    return rows.where(found), rows.where(~found)
