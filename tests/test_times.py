"""Tweet creation time parsing."""

import datetime as dt

from pyspark.sql import functions as F

from rivulet.functions.times import parse_created_at

CASES = [
    ("Thu Sep 12 18:30:05 +0000 2013", dt.datetime(2013, 9, 12, 18, 30, 5)),
    ("Thu Sep 12 18:30:05 -0600 2013", dt.datetime(2013, 9, 13, 0, 30, 5)),
    ("thu sep 12 18:30:05 +0000 2013", dt.datetime(2013, 9, 12, 18, 30, 5)),
    ("Mon Sep 2 18:30:05 +0000 2013", dt.datetime(2013, 9, 2, 18, 30, 5)),
    ("Mon Sep 12 18:30:05 +0000 2013", None),
    ("Xyz Sep 12 18:30:05 +0000 2013", None),
    ("Thu Sep 31 18:30:05 +0000 2013", None),
    ("2013-09-12T18:30:05Z", None),
    ("Thursday September 12 18:30:05 +0000 2013", None),
    ("Thu Sep 12 18:30:05 GMT 2013", None),
    ("Thu Sep 12 18:30:05 +0000 2013 x", None),
    ("Thu Sep 12 18:30:05 +0000 2013\n", None),
    ("Thu Sep 12 24:30:05 +0000 2013", None),
    (None, None),
]


def test_created_at(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "created_at string")
    got = [r["t"] for r in df.select(parse_created_at(F.col("created_at")).alias("t")).collect()]
    assert got == [e for _, e in CASES]


def test_created_at_ignores_session_zone(spark):
    df = spark.createDataFrame([("Thu Sep 12 18:30:05 -0600 2013",)], "created_at string")
    spark.conf.set("spark.sql.session.timeZone", "America/Denver")
    try:
        micros = df.select(F.unix_micros(parse_created_at(F.col("created_at")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2013, 9, 13, 0, 30, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
