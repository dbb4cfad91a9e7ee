import datetime as dt

from pyspark.sql import functions as F

from sitewatch.functions.dates import parse_export_date

CASES = [
    ("2026-04-07", dt.date(2026, 4, 7)),
    ("2026-04-07 10:00:00", dt.date(2026, 4, 7)),
    ("2026-04-07T23:30:00-02:00", dt.date(2026, 4, 8)),
    ("2026-04-07T00:30:00+14:00", dt.date(2026, 4, 6)),
    ("2026-04-07T10:00:00Z", dt.date(2026, 4, 7)),
    ("2026-04-07T23:30Z", dt.date(2026, 4, 7)),
    ("2026-04-07 10:00", dt.date(2026, 4, 7)),
    ("2026-04-07 10:00:00.123456", dt.date(2026, 4, 7)),
    ("2026-4-7", None),
    ("2026-04-07 junk", None),
    (" 2026-04-07", None),
    ("2026-04-07 ", None),
    ("2026-04-07\n", None),
    ("2026", None),
    ("46119", None),
    ("2026-02-30", None),
    ("2026-04-07 24:00", None),
    ("2026/04/07", None),
    ("07/04/2026", None),
    ("20/01/2026", None),
    ("not-a-date", None),
    ("soon", None),
    ("", None),
    (None, None),
]


def test_strict_dates(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = dict(
        (r["t"], r["d"]) for r in df.select("t", parse_export_date(F.col("t")).alias("d")).collect()
    )
    for text, expected in CASES:
        assert got[text] == expected, text
