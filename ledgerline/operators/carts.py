"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.latest import keep_first


def carts(tx: DataFrame) -> DataFrame:
    """One row per cart with its different ``products``, sorted by code point.

    A cart is what one customer bought at one record time. Only the first record of a
    transaction counts, so re-sends and corrections form no carts. Records without
    a customer or product belong to none.
    """
    first = keep_first(tx.select("transactionId", "customerId", "productId", "arrival_ts", "partition", "offset"), ["transactionId"])
    sold = first.where(F.col("customerId").isNotNull() & F.col("productId").isNotNull())
    return sold.groupBy("customerId", "arrival_ts").agg(F.array_sort(F.collect_set("productId")).alias("products"))


def bought_together(stored_carts: DataFrame) -> DataFrame:
    """Every pair of products found in a cart: ``carts`` with both, and ``lift``, how
    many times more there are than if products met by chance.

    Pairs are formed inside each cart, so no table is joined with itself. The carts
    are read three times; feed them from a stored table.
    """
    n = stored_carts.count()
    holding = stored_carts.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("n"))
    several = stored_carts.where(F.size("products") > 1)
    firsts = several.select("products", F.posexplode("products").alias("at", "product_a"))
    pairs = firsts.select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("carts"))
    a = holding.select(F.col("product").alias("product_a"), F.col("n").alias("_a"))
    b = holding.select(F.col("product").alias("product_b"), F.col("n").alias("_b"))
    lift = F.col("carts").cast("double") * F.lit(float(n)) / (F.col("_a").cast("double") * F.col("_b"))
    return together.join(a, "product_a").join(b, "product_b").select("product_a", "product_b", "carts", lift.alias("lift"))
