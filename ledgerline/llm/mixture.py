"""Mixing sources to target token shares by entropy balancing.

Every source gets a target number of words. Of all document rates that meet the
targets, entropy balancing takes those closest (in relative entropy) to one
copy of each document, with at most ``most_copies`` copies. Their form is an
exponential tilt of the odds by document size; the tilt of each source is the
minimum of a convex dual, found by Newton steps. A step is one aggregation over
the histogram of document sizes, which holds all the dual needs of the corpus.

The rates are then rounded to whole copies. Documents are lined up by size and
the running sum of their rates is cut at whole numbers, so copies fall evenly
over small and large documents and a source's words stay close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import WORD_PATTERN, stored

# Rates are summed as whole millionths, so sums do not depend on their order.
UNIT = 1_000_000
# Starting points of the cut that are compared for each source.
PHASES = 16


def _source_key() -> Column:
    """The source as a join key in which null is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def measured(documents: DataFrame) -> DataFrame:
    """Each document's source and size in words (a null text has none)."""
    return documents.select(
        "doc_id",
        "source",
        _source_key().alias("source_key"),
        F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD_PATTERN)).cast("long").alias("size"),
    )


def repeating_weights(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Weights dealt to the sources in code-point order, null last, repeating."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    dealt = F.array(*[F.lit(float(w)) for w in weights])
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    return sizes.select("source", "source_key").distinct().select("source_key", F.get(dealt, place).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most_copies: int) -> DataFrame:
    """Words wanted of each source: `share` times all words, split by weight;
    what exceeds `most_copies` times a source's size goes to the others.

    With every target the smaller of its ceiling and weight times a common
    level, the level is the largest of those found by assuming that the k
    sources with the lowest ceilings per weight are full.
    """
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    rows = totals.join(weights, "source_key").withColumn("ceiling", F.col("source_size") * F.lit(float(most_copies)))
    by_ceiling = Window.orderBy(F.col("ceiling") / F.col("weight"), "source_key")
    full = F.coalesce(F.sum("ceiling").over(by_ceiling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_ceiling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    wanted = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = rows.withColumn("level", (wanted - full) / open_weight)
    target = F.least("ceiling", F.max("level").over(everything) * F.col("weight"))
    return levels.select("source_key", "source_size", "rows", "ceiling", target.alias("target"))


def _rate(tilt: Column, size: Column, mean: Column, most_copies: int) -> Column:
    """Copies of a document of this size: one without a tilt, `most_copies` at most."""
    return F.lit(float(most_copies)) / (1 + F.lit(float(most_copies - 1)) * F.exp(-tilt * size / mean))


def dual_tilts(sizes: DataFrame, targets: DataFrame, most_copies: int, steps: int = 40) -> DataFrame:
    """The tilt of each source at which its expected words equal its target.

    Newton's method on the dual's gradient; a step that leaves the interval
    known to hold the root is replaced by the interval's middle. Sources whose
    target is their ceiling (or nothing) need no tilt and are left out.
    """
    histogram = stored(sizes.where("size > 0").groupBy("source_key", "size").count(), "size-histogram")
    mean = F.col("source_size") / F.col("rows")
    state = targets.where("target > 0 and target < ceiling * (1 - 1e-9)").select(
        "source_key", "target", mean.alias("mean"),
        F.lit(0.0).alias("tilt"), F.lit(-64.0).alias("low"), F.lit(64.0).alias("high"), F.lit(1.0).alias("error"),
    )
    state = stored(state.coalesce(1), "mixture-tilts")
    for _ in range(steps):
        rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"), most_copies)
        words = F.col("count") * F.col("size")
        sums = histogram.join(state, "source_key").groupBy(
            "source_key", "target", "mean", "tilt", "low", "high"
        ).agg(
            (F.sum(words * rate) - F.col("target")).alias("gradient"),
            F.sum(words * F.col("size") / F.col("mean") * rate * (1 - rate / most_copies)).alias("curvature"),
        )
        above = F.col("gradient") > 0
        bounds = sums.withColumns({
            "low": F.when(above, F.col("low")).otherwise(F.col("tilt")),
            "high": F.when(above, F.col("tilt")).otherwise(F.col("high")),
            "step": F.try_divide(F.col("gradient"), F.col("curvature")),
            "error": F.abs(F.col("gradient")) / F.col("target"),
        })
        newton = F.col("tilt") - F.col("step")
        middle = (F.col("low") + F.col("high")) / 2
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        state = stored(
            bounds.select(
                "source_key", "target", "mean",
                F.when(F.col("error") < 1e-7, F.col("tilt")).when(inside, newton).otherwise(middle).alias("tilt"),
                "low", "high", "error",
            ).coalesce(1),
            "mixture-tilts",
        )
        if (state.agg(F.max("error")).first()[0] or 0.0) < 1e-7:
            break
    return state.select("source_key", "tilt", "mean")


def mix(
    documents: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most_copies: int = 2,
    rows_per_slice: int = 100_000,
) -> DataFrame:
    """How many copies of each document the mixture takes.

    ``documents`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored. A null source is a source, a null text has size 0. Documents
    without words get one copy and take no words. Rows that repeat a doc_id are
    counted and judged row by row. An empty input gives an empty result. The
    outcome depends only on the rows, not on their order or partitions.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of the source),
    ``taken`` (words taken, repeats counted) and ``copies``.
    """
    sizes = stored(measured(documents), "document-sizes")
    targets = stored(
        source_targets(sizes, repeating_weights(sizes, weights), share, most_copies).coalesce(1), "source-targets"
    )
    tilts = dual_tilts(sizes, targets, most_copies)
    slices = 1 + (targets.agg(F.sum("rows")).first()[0] or 0) // rows_per_slice

    rate = (
        F.when(F.col("size") == 0, 1.0)
        .when(F.col("tilt").isNotNull(), _rate(F.col("tilt"), F.col("size"), F.col("mean"), most_copies))
        .when(F.col("target") > 0, float(most_copies))
        .otherwise(0.0)
    )
    rated = (
        sizes.drop("source").join(targets.drop("rows", "ceiling"), "source_key").join(tilts, "source_key", "left")
        .select(
            "doc_id", "source_key", "size", "source_size", "target",
            F.round(rate * UNIT).cast("long").alias("rate"),
            F.floor(F.log2(F.col("size") + 1.0) * 8).alias("band"),
            F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("slice"),
        )
    )
    # The running sum over a source: within a (size band, slice), after the sum
    # of all earlier ones. So no task holds a whole source.
    part = ["source_key", "band", "slice"]
    within = Window.partitionBy(*part).orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    # Rows may repeat a doc_id; their part and their place in it tell them apart.
    place = F.struct("band", "slice", F.row_number().over(within).alias("row")).alias("place")
    line = stored(rated.select("*", F.sum("rate").over(within).alias("sum"), place), "document-rates")
    earlier = Window.partitionBy("source_key").orderBy("band", "slice").rowsBetween(Window.unboundedPreceding, -1)
    before = line.groupBy(*part).agg(F.sum("rate").alias("all")).select(
        *part, F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before")
    )
    line = line.join(before, part).withColumn("sum", F.col("sum") + F.col("before"))

    def copies(phase: Column) -> Column:
        return F.floor((F.col("sum") + phase) / UNIT) - F.floor((F.col("sum") - F.col("rate") + phase) / UNIT)

    phases = [F.lit(i * UNIT // PHASES) for i in range(PHASES)]
    tried = line.groupBy("source_key").agg(
        F.first("target").alias("wanted"), F.array(*[F.sum(F.col("size") * copies(p)) for p in phases]).alias("taken")
    ).select("source_key", "wanted", F.posexplode("taken").alias("phase", "taken"))
    best = tried.groupBy("source_key").agg(
        F.min_by(F.struct("phase", (F.col("wanted") - F.col("taken")).alias("gap")), F.struct(F.abs(F.col("taken") - F.col("wanted")), "phase")).alias("cut")
    ).select("source_key", "cut.*")
    # Tables with a row per source are stored before documents are joined to them:
    # by its known size Spark then sends the table to every task, or splits a large
    # source, which it cannot do while the same stage still aggregates by source.
    best = stored(best.coalesce(1), "source-cuts")
    chosen = F.floor(F.col("phase") * UNIT / PHASES)
    rounded = stored(line.join(best, "source_key").withColumn("copies", copies(chosen)), "rounded-rates")
    # One document more or less closes most of the gap that rounding leaves.
    gap, size = F.col("gap"), F.col("size")
    open_to_change = F.when(gap > 0, F.col("copies") < most_copies).otherwise(F.col("copies") > 0)
    left = F.abs(size - F.abs(gap))
    closing = rounded.where(open_to_change & (left < F.abs(gap))).groupBy("source_key").agg(
        F.min_by("place", F.struct(left, "doc_id", "place")).alias("closing")
    )
    closing = stored(closing.coalesce(1), "closing-documents")
    final = F.col("copies") + F.when(F.col("place") == F.col("closing"), F.signum(gap).cast("long")).otherwise(0)
    return rounded.join(closing, "source_key", "left").withColumn("copies", final).select(
        "doc_id", "size", "source_size", "target", (size * F.col("copies")).alias("taken"), "copies"
    )


def mixed_documents(documents: DataFrame, **settings) -> DataFrame:
    """The mixture itself: every document as many times as it is taken. Rows
    that repeat a doc_id, or have none, all get the copies of one of them."""
    taken = mix(documents, **settings).groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return (
        documents.join(taken.withColumnRenamed("doc_id", "_doc_id"), F.col("doc_id").eqNullSafe(F.col("_doc_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
        .select(*documents.columns)
    )
