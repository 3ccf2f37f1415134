"""Approximate nearest neighbours by projections in a kd-tree.

Vectors of unit length are projected onto a few random directions. By the
projections a kd-tree divides them into cells, one group of tasks each, and every
cell into leaves. A query goes through leaves in the order of their projected
distance and compares whole vectors. The projected square distance of a vector
over its true square distance follows a chi-square distribution, so at some
point it has become unlikely that a leaf still unseen holds anything nearer than
the k-th neighbour found: the query stops there. The same test decides, after a
query's own cell, which other cells it must visit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

DIRECTIONS = 8
CELL_ROWS, SAMPLE_PER_CELL, LEAF_ROWS = 20_000, 64, 64
#: Chance that a true neighbour lies beyond the point where a query stops.
MISS_CHANCE = 0.02


def _stop_ratio(chance: float) -> float:
    """The value that a chi-square variable with DIRECTIONS (an even number) degrees
    of freedom exceeds with probability `chance`."""
    low, high = 0.0, 200.0
    for _ in range(60):
        x = (low + high) / 2
        term = total = 1.0
        for i in range(1, DIRECTIONS // 2):
            term *= x / 2 / i
            total += term
        low, high = (x, high) if np.exp(-x / 2) * total > chance else (low, x)
    return high


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Cells:
    """The upper part of the kd-tree: splits in level order, and a box per cell."""

    def __init__(self, sample: np.ndarray, directions: np.ndarray, cells: int):
        self.directions, self.splits, groups = directions, [], [sample @ directions]
        low, high = [np.full(DIRECTIONS, -np.inf)], [np.full(DIRECTIONS, np.inf)]
        while len(groups) < cells:
            halves, lows, highs, level = [], [], [], []
            for points, lo, hi in zip(groups, low, high):
                axis = int(np.argmax(points.std(axis=0))) if len(points) > 1 else 0
                value = float(np.median(points[:, axis])) if len(points) else 0.0
                left = points[:, axis] < value
                level.append((axis, value))
                halves += [points[left], points[~left]]
                middle_high, middle_low = hi.copy(), lo.copy()
                middle_high[axis], middle_low[axis] = min(hi[axis], value), max(lo[axis], value)
                lows += [lo, middle_low]
                highs += [middle_high, hi]
            self.splits.append((np.array([a for a, _ in level]), np.array([v for _, v in level])))
            groups, low, high = halves, lows, highs
        self.low, self.high = np.array(low), np.array(high)

    def of(self, projected: np.ndarray) -> np.ndarray:
        cell, rows = np.zeros(len(projected), np.int64), np.arange(len(projected))
        for axes, values in self.splits:
            cell = cell * 2 + (projected[rows, axes[cell]] >= values[cell])
        return cell


def _box_distance(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Square distance from a point to each box."""
    gap = np.maximum(np.maximum(low - point, point - high), 0)
    return np.einsum("ij,ij->i", gap, gap)


class Leaves:
    """The vectors of one cell in the leaves of its kd-tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, directions: np.ndarray):
        unit = _unit(vectors)
        projected, open_parts, leaves = unit @ directions, [np.arange(len(ids))], []
        while open_parts:
            part = open_parts.pop()
            if len(part) <= LEAF_ROWS:
                leaves.append(part)
                continue
            spread = projected[part]
            order = np.argpartition(spread[:, int(np.argmax(spread.std(axis=0)))], len(part) // 2)
            open_parts += [part[order[: len(part) // 2]], part[order[len(part) // 2 :]]]
        order = np.concatenate(leaves)
        self.ids, self.unit = ids[order], unit[order]
        self.bounds = np.cumsum([0, *map(len, leaves)])
        self.low = np.array([projected[part].min(axis=0) for part in leaves])
        self.high = np.array([projected[part].max(axis=0) for part in leaves])

    def search(self, query_id: int, unit: np.ndarray, projected: np.ndarray, k: int, ratio: float, bound: float) -> list[tuple[int, float]]:
        """The k nearest found; `bound` is a square distance known to be reached elsewhere."""
        distance = _box_distance(projected, self.low, self.high)
        ids, scores, at, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        order = np.argsort(distance)
        while at < len(order) and distance[order[at]] < ratio * bound:
            rows = np.concatenate([np.arange(self.bounds[i], self.bounds[i + 1]) for i in order[at : at + step]])
            rows = rows[self.ids[rows] != query_id]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, self.unit[rows] @ unit])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                bound = min(bound, max(2 - 2 * scores[-1], 0) + 1e-12)
            at, step = at + step, min(step * 2, 64)
        return list(zip(ids.tolist(), scores.tolist()))


def _search(directions: np.ndarray, k: int, ratio: float):
    """For rows sorted by cell, indexed vectors before queries: each query's k
    nearest in the cell. Only one cell's vectors are held at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held, leaves = None, [], None
        for batch in batches:
            cells, is_query = batch.column("cell").to_numpy(), np.asarray(batch.column("is_query"))
            borders = np.flatnonzero((cells[1:] != cells[:-1]) | (is_query[1:] != is_query[:-1])) + 1
            for at, to in zip([0, *borders], [*borders, len(cells)]):
                part = batch.slice(at, to - at)
                ids, vectors = part.column("vec_id").to_numpy(), _matrix(part.column("embedding"))
                if cells[at] != cell:
                    cell, held, leaves = cells[at], [], None
                if not is_query[at]:
                    held.append((ids, vectors))
                    continue
                if leaves is None and held:
                    leaves, held = Leaves(*(np.concatenate(x) for x in zip(*held)), directions), []
                if leaves is None:
                    continue
                unit, bounds = _unit(vectors), part.column("bound").to_numpy()
                found = [
                    (q, i, s)
                    for q, u, p, b in zip(ids.tolist(), unit, unit @ directions, bounds)
                    for i, s in leaves.search(q, u, p, k, ratio, b)
                ]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that have a direction: not null or zero, all components finite."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", "embedding").where(~bad & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the largest cosine to each query, itself excluded.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, zero or hold null or non-finite components take no part,
    nor do vectors whose length differs from most. If fewer than k are left, all
    are returned. Of equal vectors those with the smallest ids count.

    Returns ``query_id``, ``rank`` (from 1; equal scores by smaller id),
    ``vec_id`` and ``score``, the cosine in double precision. The search is
    approximate: a true neighbour is missed with a small chance (MISS_CHANCE).
    """
    spark = vectors.sparkSession
    schema = "query_id long, vec_id long, score double"
    rows = usable(vectors)
    sizes = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fits = F.size("embedding") == sizes["size"]
    # More than k + 1 copies of a vector cannot all be among anyone's k nearest.
    copies = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    index = rows.where(fits).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    index = stored(index, "distinct-vectors")

    count = index.count()
    cells = 1 << max(0, int(np.ceil(np.log2(max(1, count / CELL_ROWS)))))
    every = max(1, count // (cells * SAMPLE_PER_CELL))
    directions = np.random.default_rng(7).standard_normal((sizes["size"], DIRECTIONS))
    sample = index.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).select("embedding").toArrow().column(0).combine_chunks()
    tree = spark.sparkContext.broadcast(
        Cells(_unit(_matrix(sample)) if len(sample) else np.zeros((0, sizes["size"])), directions, cells)
    )
    ratio = _stop_ratio(MISS_CHANCE)

    @F.arrow_udf("long")
    def cell_of(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.value.of(_unit(_matrix(embeddings)) @ tree.value.directions) if len(embeddings) else [], pa.int64())

    @F.arrow_udf("array<long>")
    def other_cells(embeddings: pa.Array, bounds: pa.Array) -> pa.Array:
        """Cells beside its own that may hold something nearer than the bound."""
        if not len(embeddings):
            return pa.array([], pa.list_(pa.int64()))
        projected = _unit(_matrix(embeddings)) @ tree.value.directions
        near = [
            np.flatnonzero(_box_distance(p, tree.value.low, tree.value.high) < ratio * b)
            for p, b in zip(projected, bounds.to_numpy())
        ]
        return pa.array([n[n != own].tolist() for n, own in zip(near, tree.value.of(projected))], pa.list_(pa.int64()))

    def search(asked: DataFrame) -> DataFrame:
        both = placed.union(asked.select("cell", F.lit(True), "vec_id", "embedding", "bound"))
        dealt = both.repartition("cell").sortWithinPartitions("cell", "is_query")
        return dealt.mapInArrow(_search(directions, k, ratio), schema)

    placed = index.select(
        cell_of("embedding").alias("cell"), F.lit(False).alias("is_query"), "vec_id", "embedding", F.lit(4.0).alias("bound")
    )
    asked = usable(queries).where(fits)
    own = stored(search(asked.select("*", cell_of("embedding").alias("cell"), F.lit(4.1).alias("bound"))), "own-cell")
    reached = _best(own, k).where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.greatest(2 - 2 * F.col("score"), F.lit(0.0)).alias("reached")
    )
    bounded = asked.join(reached, "vec_id", "left").withColumn("bound", F.coalesce(F.col("reached") + 1e-12, F.lit(4.1)))
    others = bounded.select("vec_id", "embedding", "bound", F.explode(other_cells("embedding", "bound")).alias("cell"))
    found = own.union(search(others)) if cells > 1 else own
    return _best(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
