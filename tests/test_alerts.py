"""Alerts must not depend on how the topic is cut into batches. Sales are made up."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from compare import diff, duck
from ledgerline.schemas import MESSAGE_SCHEMA, TOPIC
from ledgerline.sources.topic import TopicStream
from ledgerline.streaming.alerts import UNUSUAL_SALES_SQL, unusual_sales_job


def _messages(count):
    rnd = random.Random(5)
    rows = []
    for i in range(count):
        # Some sales come again, changed or under another customer.
        own = rnd.randrange(i) if i and rnd.random() < 0.15 else i
        cost = round(rnd.uniform(5, 30) * (20 if rnd.random() < 0.05 else 1), 2)
        sale = {"transactionId": f"t{own}", "customerId": rnd.choice(["hot", "hot", "a", "b", None]),
                "currency": rnd.choice(["USD", "USD", "GBP", None]), "totalCost": cost}
        at = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rnd.randrange(600))
        rows.append((None, json.dumps(sale).encode(), TOPIC, i % 3, i, at))
    return rows


def test_alerts_on_shuffled_batches_and_a_replay(spark, scratch):
    topic = scratch + "/txn_messages.parquet"
    for part in range(4):
        spark.createDataFrame(_messages(600)[part::4], MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic)
    source = TopicStream(topic, files_per_batch=1)
    query, alerts = unusual_sales_job(spark, source, scratch + "/job")
    query.awaitTermination()
    con = duck(scratch + "/none")
    con.execute(f"CREATE VIEW txn_messages AS SELECT * FROM read_parquet('{topic}/*.parquet')")
    expected = con.sql(UNUSUAL_SALES_SQL).fetchall()
    got = [tuple(r) for r in alerts.read().collect()]
    assert len(expected) > 5 and not diff(got, expected)

    # Without its commit marker the last batch runs again.
    commits = scratch + "/job/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    assert last == 3
    for marker in (str(last), f".{last}.crc"):
        os.remove(f"{commits}/{marker}")
    query, alerts = unusual_sales_job(spark, source, scratch + "/job")
    query.awaitTermination()
    assert not diff([tuple(r) for r in alerts.read().collect()], expected)
