"""Periods in which a hashtag is used far more than it usually is.

Each hour of a burst counts as evidence for a doubled rate of use, and each burst costs as much as choosing
one hour among all: the two-state model of Kleinberg (Bursty and Hierarchical Structure in Streams, 2003).
The bursts of a hashtag are the periods with the largest total weight.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.hashtags import distinct_tags

FOUND = "array<struct<first: long, last: long, n: long, weight: double>>"


def best_periods(hours: list[int], counts: list[int], n_hours: int) -> list[tuple[int, int, int, float]]:
    """``(first hour, last hour, uses, weight)`` of the periods with the largest total weight.

    ``hours`` are those with uses, in order. Only they can begin or end a period.
    """
    mean, cost = sum(counts) / n_hours, math.log(n_hours)
    # The best total up to here, outside and inside a period, each with its closed periods as a chain.
    outside, inside = (0.0, None), (-math.inf, None, 0, 0)
    before = hours[0] if hours else 0
    for hour, count in zip(hours, counts, strict=True):
        total, closed, first, uses = inside
        inside = max((total - mean * (hour - before - 1), closed, first, uses), (outside[0] - cost, outside[1], hour, 0), key=lambda s: s[0])
        total, closed, first, uses = inside
        inside = (total + count * math.log(2) - mean, closed, first, uses + count)
        if inside[0] > outside[0]:
            outside = (inside[0], (closed, first, hour, inside[3]))
        before = hour
    periods, chain = [], outside[1]
    while chain:
        chain, first, last, uses = chain
        periods.append((first, last, uses, uses * math.log(2) - mean * (last - first + 1) - cost))
    return periods[::-1]


def hashtag_bursts(docs: DataFrame) -> DataFrame:
    """``hashtag, start_hour, end_hour, n_tweets, weight`` for every burst of every hashtag.

    Documents without a timestamp take no part. Uses are counted per hour first, so what is gathered for a
    hashtag is bounded by the hours that the store covers.
    """
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    dated = docs.where(F.col("timestamp").isNotNull()).select(hour.alias("hour"), distinct_tags().alias("tags"))
    span = dated.agg((F.max("hour") - F.min("hour") + 1).alias("n")).first().n

    @F.pandas_udf(FOUND)
    def periods(hours: pd.Series, counts: pd.Series) -> pd.Series:
        names = ("first", "last", "n", "weight")
        return pd.Series([[dict(zip(names, p, strict=True)) for p in best_periods(h.tolist(), c.tolist(), span)]
                          for h, c in zip(hours, counts, strict=True)], dtype=object)

    hourly = dated.select("hour", F.explode("tags").alias("hashtag")).groupBy("hashtag", "hour").agg(F.count(F.lit(1)).alias("n"))
    series = hourly.groupBy("hashtag").agg(F.array_sort(F.collect_list(F.struct("hour", "n"))).alias("used"))
    return series.select("hashtag", F.inline(periods("used.hour", "used.n"))).select(
        "hashtag", F.timestamp_seconds(F.col("first") * 3600).alias("start_hour"), F.timestamp_seconds(F.col("last") * 3600).alias("end_hour"),
        F.col("n").alias("n_tweets"), "weight")
