"""Comparison of Spark results with DuckDB results as multisets of rows."""

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = (
    "export_rows",
    "export_files",
    "export_batches",
    "accepted_types",
    "registry_sites",
    "site_profiles",
    "subscriptions",
    "supplier_links",
    "review_decisions",
    "delivery_log",
)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.collect())


def rows_of_duckdb(base_dir, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in cur.fetchall())


def assert_same_rows(spark_df, base_dir, sql):
    columns = spark_df.columns
    got = rows_of_spark(spark_df, columns)
    want = rows_of_duckdb(base_dir, sql, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
