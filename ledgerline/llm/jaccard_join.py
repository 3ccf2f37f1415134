"""Groups of near-duplicate texts by an exact Jaccard join on word n-grams.

A text is the set of its 5-word shingles, and two texts are linked when they share
at least 80 of 100 shingles of their union. All links count, but the result is
each text's group, so the join uses what sets have to do with each other instead
of answering every set anew:

* Equal sets are one set.
* Sets meet in index lists: in a fixed order of shingles, rare ones first, linked
  sets share a shingle among their first n/5 + 1. How often a shingle occurs is read
  from a table of counters that all tasks add to, so the order does not depend on
  how the texts are dealt. Shingles that share a counter look more frequent than they are,
  which changes the order but no link. The later a shingle stands in a
  set's order, the smaller a partner must be that could first be met there, so
  blocks of a list are skipped by position and size.
* A set takes over the answer of a very similar one: it is first compared with the
  set that leads most of its lists (the one with the fewest shingles of its own),
  and if they are linked it joins that group.
* After that only pairs of sets from different groups are left to compare. The
  number of list entries that they share bounds their similarity and settles most
  pairs without reading the sets. Lists of the same sets would give the same pairs
  again and again (texts that quote one passage share all of its shingles), so only
  the first of them in the order of shingles is read.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.graph import components
from ledgerline.llm.storage import may_contain, membership_bits, stored
from ledgerline.llm.words import hash_words, mix, text_blocks
from ledgerline.session import prepare_session

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 20
#: Counters of shingles, and how many of them travel in one row.
COUNTERS, COUNTERS_A_ROW = 1 << 23, 1 << 16
BITMAP_WORDS = 1 << 16
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's different shingles. A text with fewer
    words than a shingle is one shingle; without words its set is empty."""
    words = hash_words(texts)
    n = len(words.hashes)
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    sums = np.zeros(n, np.uint64)
    for i, factor in enumerate(_FACTORS):
        sums += padded[i : i + n] * factor
    shingles, sets = mix(sums), []
    for first, end in zip(words.first_of_text[:-1].tolist(), words.first_of_text[1:].tolist()):
        if end - first >= SHINGLE_WORDS:
            found = shingles[first : end - SHINGLE_WORDS + 1].copy()
            found.sort()
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif end > first:
            few = end - first
            sets.append(mix((words.hashes[first:end] * _FACTORS[:few]).sum(keepdims=True, dtype=np.uint64) + np.uint64(few)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _set_hash(tokens: np.ndarray) -> int:
    return int(mix(tokens * _FACTORS[0] + _FACTORS[1]).sum(dtype=np.uint64).view(np.int64)) if len(tokens) else 0


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text")
        for at, to in text_blocks(texts, BLOCK_BYTES):
            yield ids.slice(at, to - at).to_pylist(), shingle_sets(texts.slice(at, to - at))


def _counter_of(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _packed(counts: np.ndarray) -> bytes:
    """Counters as compressed bytes. All their lowest bytes come first: most of the others are zero."""
    return pa.compress(np.ascontiguousarray(counts.view(np.uint8).reshape(-1, 4).T), codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * COUNTERS_A_ROW, codec="zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set, then this task's counters: in how many different sets the
    shingles of each counter occur."""
    names = ["doc_id", "name", "n", "part", "counts"]
    counts, seen = np.zeros(COUNTERS, np.int32), set()
    for ids, sets in _blocks(batches):
        hashes = [_set_hash(s) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(hashes, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
             pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())], names,
        )
        for name, s in zip(hashes, sets):
            if name not in seen:
                seen.add(name)
                np.add.at(counts, _counter_of(s), 1)
    if seen:
        for part, at in enumerate(range(0, COUNTERS, COUNTERS_A_ROW)):
            none = pa.nulls(1, pa.int64())
            own = _packed(counts[at : at + COUNTERS_A_ROW])
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array([part], pa.int32()), pa.array([own], pa.binary())], names)


def _add_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of all tasks' counters, up to 65,535."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(column.to_pylist() for column in batch.columns)):
            totals.setdefault(part, np.zeros(COUNTERS_A_ROW, np.int64))
            totals[part] += _unpacked(counts)
    sums = [np.minimum(t, 65_535).astype(np.uint16).tobytes() for t in totals.values()]
    yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(sums, pa.binary())], ["part", "counts"])


def _list_entries(counters: Broadcast):
    """Entries of the index lists: the first n/5 + 1 shingles of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, sets in _blocks(batches):
            tokens, owners, sizes = [np.zeros(0, np.uint64)], [], []
            for s in sets:
                if not len(s) or (name := _set_hash(s)) in seen:
                    continue
                seen.add(name)
                # The set is sorted, so among equal counts the order is that of the hashes.
                first = np.argsort(counters.value[_counter_of(s)], kind="stable")[: len(s) // 5 + 1]
                tokens.append(s[first]), owners.append((name, len(first))), sizes.append(len(s))
            many = [n for _, n in owners]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(tokens).view(np.int64)),
                    pa.array(np.repeat(np.array([o for o, _ in owners], np.int64), many)),
                    pa.array(np.repeat(np.array(sizes, np.int32), many)),
                    pa.array(np.concatenate([np.zeros(0, np.int32), *[np.arange(m, dtype=np.int32) for m in many]])),
                ],
                ["token", "name", "n", "position"],
            )

    return run


def _shingles_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _blocks(batches):
        offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
        tokens = pa.array(np.concatenate(sets).view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), tokens)], ["doc_id", "tokens"])


def _sizes_fit(n: Column, m: Column) -> Column:
    return F.least(n, m) * 100 >= F.greatest(n, m) * 80


def _enough(shared: Column, n: Column, m: Column) -> Column:
    """100 * intersection >= 80 * union, by the intersection and the set sizes."""
    return shared * 180 >= (n + m) * 80


def _may_link(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Pairs of sets that can be linked by the number of list entries they share: of
    the set whose entries end first in the order, only shingles without an entry can
    add to those."""
    n, m = F.col("n"), F.col("m")
    shared = F.size(F.array_intersect("entries_a", "entries_b"))
    rest = F.greatest(n - F.floor(n / 5) - 1, m - F.floor(m / 5) - 1)
    return (
        pairs.join(entries.toDF("a", "entries_a"), "a").join(entries.toDF("b", "entries_b"), "b")
        .where(_enough(shared + rest, n, m)).select("a", "b", "n", "m")
    )


def _linked(documents: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those pairs of sets (``a``, ``b``, sizes ``n``, ``m``) that are linked."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    holders = stored(sets.join(wanted, "name").groupBy("name").agg(F.min("doc_id").alias("doc_id")), "set-holders")
    bits = stored(membership_bits(holders.select(F.col("doc_id").alias("key")), BITMAP_WORDS), "holder-bitmap")
    read = documents.where(may_contain(bits.scalar(), F.col("doc_id"), BITMAP_WORDS)).mapInArrow(
        _shingles_of, "doc_id long, tokens array<long>"
    )
    held = stored(read.join(holders, "doc_id").dropDuplicates(["name"]).select("name", "tokens"), "shingle-sets")
    return (
        pairs.join(held.toDF("a", "tokens_a"), "a").join(held.toDF("b", "tokens_b"), "b")
        .where(_enough(F.size(F.array_intersect("tokens_a", "tokens_b")), F.col("n"), F.col("m")))
        .select("a", "b")
    )


def _different_lists(entries: DataFrame) -> DataFrame:
    """The entries of lists that hold sets of several groups, one list for each choice of
    sets: the first in the order of shingles, which reaches furthest for all of its sets."""
    members = F.struct(F.count("*"), F.bit_xor("name"), F.bit_xor(F.xxhash64("name")))
    lists = entries.groupBy("token").agg(
        members.alias("members"), F.max("reach").alias("reach"), (F.min("component") != F.max("component")).alias("mixed")
    )
    first = lists.where("mixed").groupBy("members").agg(F.max_by("token", F.struct("reach", "token")).alias("token"))
    return entries.join(first.select("token"), "token")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A null
    text, or one without words, has no shingles and is linked with nothing. Rows
    that repeat a doc_id must repeat its text. A document with a null doc_id is
    linked with nothing and gets a null component_id. An empty input gives an
    empty result.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id
    that can be reached over links.
    """
    documents = documents.select("doc_id", "text")
    spark = prepare_session(documents.sparkSession)
    described = stored(
        documents.mapInArrow(_describe, "doc_id long, name long, n long, part int, counts binary"), "described-sets"
    )
    every_set = described.where("part is null").select("doc_id", "name", "n")
    documents, sets = (rows.where("doc_id is not null") for rows in (documents, every_set))
    parts = described.where("part is not null").select("part", "counts").repartition("part")
    counters = np.zeros(COUNTERS, np.uint16)
    sums = stored(parts.mapInArrow(_add_counters, "part int, counts binary"), "shingle-counters")
    for part, counts in sums.toLocalIterator():
        counters[part * COUNTERS_A_ROW :][:COUNTERS_A_ROW] = np.frombuffer(counts, np.uint16)
    listed = documents.mapInArrow(
        _list_entries(spark.sparkContext.broadcast(counters)), "token long, name long, n int, position int"
    )

    in_list = Window.partitionBy("token").orderBy("position", "name")
    whole = in_list.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # ``reach``: the largest partner that can first be met at this position.
    reach = (F.floor((F.col("n") - F.col("position")) * 9 / 4) - F.col("n")).cast("int")
    lists = stored(
        listed.select(
            "token", "name", "n", "position",
            F.lag("name").over(in_list).alias("before"),
            F.first(F.struct("name", "n")).over(in_list).alias("leader"),
            (F.min("name").over(whole) != F.max("name").over(whole)).alias("shared"),
        )
        .where("shared and (before is null or before <> name)").select("token", "name", "n", reach.alias("reach"), "leader"),
        "index-lists",
    )
    entries = stored(lists.groupBy("name").agg(F.collect_list("token").alias("entries")), "shared-entries")

    # Each set and the leader of most of its lists.
    led = lists.where("name <> leader.name").where(_sizes_fit(F.col("n"), F.col("leader.n"))).groupBy("name", "n", "leader").count()
    closest = led.groupBy("name", "n").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
    pairs = closest.select(F.col("name").alias("a"), F.col("leader.name").alias("b"), "n", F.col("leader.n").alias("m"))
    pairs = stored(_may_link(pairs, entries), "sets-and-leaders")
    links = stored(_linked(documents, sets, pairs), "leader-links")
    groups = stored(components(links), "groups")

    # What is left: sets of different groups that meet in a list.
    grouped = lists.select("token", "name", "n", "reach").join(groups.withColumnRenamed("node", "name"), "name", "left").select(
        "token", "name", "n", "reach", F.coalesce("component", "name").alias("component")
    )
    grouped = stored(_different_lists(grouped), "mixed-entries")
    spans = stored(grouped.groupBy("token", "component").agg(F.min("n").alias("least"), F.max("reach").alias("reach")), "mixed-lists")
    left, right = (spans.select("token", *[F.col(c).alias(f"{c}_{s}") for c in ("component", "least", "reach")]) for s in "ab")
    meetings = left.join(right, "token").where(
        "component_a < component_b and least_a <= reach_b and least_b <= reach_a"
    ).select("token", "component_a", "component_b")
    met = (
        meetings.join(grouped.toDF("token", "a", "n", "reach_a", "component_a"), ["token", "component_a"])
        .join(grouped.toDF("token", "b", "m", "reach_b", "component_b"), ["token", "component_b"])
        .where("n <= reach_b and m <= reach_a").where(_sizes_fit(F.col("n"), F.col("m")))
        .select("a", "b", "n", "m").distinct()
    )
    met = stored(_may_link(met, entries), "open-pairs")
    if not met.isEmpty():
        links = stored(_linked(documents, sets, met).union(links), "all-links")
        groups = stored(components(links), "groups")

    holders = sets.where("n > 0").groupBy("name").agg(F.min("doc_id").alias("first"))
    named = holders.join(groups.withColumnRenamed("node", "name"), "name", "left").withColumn("component", F.coalesce("component", "name"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    answers = stored(named.join(smallest, "component").select("name", "component_id"), "set-groups")
    return every_set.join(answers, "name", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
