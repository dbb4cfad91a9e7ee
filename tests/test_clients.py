"""Client fan-out on events and subscriptions built in the test (made-up
clients and sites)."""

import datetime as dt

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 2, 1)

EVENTS = "event_id string, source_document_id string, detected_in_batch_id string, event_type string, event_timestamp timestamp, registry_site_id string, oms_location_id string, resolved_at timestamp"
SUBS = "subscription_id bigint, client_id bigint, registry_site_id string, channels array<string>, notify_resolutions boolean, created_at timestamp, ended_at timestamp"


def test_sequence_within_splits_a_hot_group(spark):
    from pyspark.sql import functions as F

    from sitewatch.operators.sequence import sequence_within

    # One group holds most rows; the numbering must still be 1..n per group.
    rows = [(1, i) for i in range(500)] + [(2, i) for i in range(7)] + [(3, 5)]
    df = spark.createDataFrame(rows, "g bigint, v bigint")
    out = sequence_within(df, "g", [-F.col("v")], partitions=8).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["seq"], r["v"]))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [s for s, _ in pairs] == list(range(1, len(pairs) + 1))
        assert [v for _, v in pairs] == sorted((v for _, v in pairs), reverse=True)
