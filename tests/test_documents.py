"""Document encoding, publishing round trips and the approximate metrics."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from compare import diff
from ledgerline.functions.decode import accepted_rows, decode_messages
from ledgerline.plans import documents, store
from ledgerline.sources.documents import find_documents, read_index_documents


def test_published_messages_decode_to_the_stored_rows(spark, small):
    published = store.publish_transactions(spark, small)
    messages = published.select(
        "key", "value", "topic", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    decoded = decode_messages(messages)
    assert decoded.where("reason is not null").count() == 0
    back = accepted_rows(decoded).select(
        "transactionId", "productId", "productName", "productCategory", "productPrice",
        "productQuantity", "productBrand", "totalCost", "currency", "customerId",
        "transactionDate", "paymentMethod",
    )
    stored = store.read_transactions_table(spark, small)
    assert not diff([tuple(r) for r in back.collect()], [tuple(r) for r in stored.collect()])


def test_approximate_metrics_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = documents.index_documents(spark, folder)
    exact = {
        r["productCategory"]: r["n"]
        for r in docs.where("productCategory is not null").groupBy("productCategory")
        .agg(F.countDistinct("customerId").alias("n")).collect()
    }
    for r in documents.approx_unique_customers_by_category(spark, folder).collect():
        assert abs(r["unique_customers"] - exact[r["productCategory"]]) <= 0.02 * exact[r["productCategory"]]
    values = {}
    for r in docs.where("productCategory is not null and totalCost is not null").collect():
        values.setdefault(r["productCategory"], []).append(r["totalCost"])
    for r in documents.approx_total_cost_percentiles(spark, folder).collect():
        v = sorted(values[r["productCategory"]])
        n = len(v)
        assert r["doc_count"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            k = next(i for i in range(n) if i + 1 >= q * n)
            assert abs(got - v[k]) <= 0.01 * abs(v[k])


def test_only_whole_documents_are_read(spark):
    # Made-up documents, most of them damaged.
    good = '{"transactionId": "a", "totalCost": 1.5}'
    texts = [good, good + " junk", good + good, good + "," + good, good + "}", "[1]", "null", "", None]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "_id string, _source string")
    got = read_index_documents(rows).collect()
    assert [(r["_id"], r["transactionId"], r["totalCost"]) for r in got] == [("0", "a", 1.5)]


def test_documents_are_parsed_once(spark, small):
    found = find_documents(documents.read_collection_documents(spark, small), productCategory="home", currency="GBP")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.lower().count("parsejson") == 1
