"""Keep the last version of each key.

The keyed sinks (relational upsert, search index) leave one row per key: the
last one to arrive. ``keep_last`` computes that net effect as one aggregation
with ``max_by``, which Spark runs with a map-side partial aggregate, so a key
repeated many times (even one holding a large share of all rows) is collapsed
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import ARRIVAL_ORDER


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """One row per distinct ``keys``: the whole row that is last by ``order``.

    ``order`` columns compare lexicographically; a null order value sorts
    first, so a row without an order (for example a stored row) loses to any
    arriving row. Keys are compared exactly; rows with a null key form one group.
    """
    return _keep(df, keys, order, F.max_by)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per distinct ``keys``: the whole row that is first by ``order``."""
    return _keep(df, keys, order, F.min_by)


def _keep(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick: Callable[[Column, Column], Column]) -> DataFrame:
    keys = list(keys)
    cols = df.columns
    others = [c for c in cols if c not in keys]
    picked = (
        df.groupBy(*keys)
        .agg(
            pick(
                F.struct(*[F.col(c) for c in others]),
                F.struct(*[F.col(c) for c in order]),
            ).alias("_kept")
        )
        .select(*keys, *[F.col("_kept")[c].alias(c) for c in others])
    )
    return picked.select(*cols)


def latest_transactions(accepted: DataFrame) -> DataFrame:
    """The last-arrived decoded record of each ``transactionId``."""
    return keep_last(accepted, ["transactionId"], ARRIVAL_ORDER)
