"""Hashtag reports over stored tweets.

Hashtags compare exactly, code point for code point; null arrays and null elements are
skipped. Counting a hashtag once per document uses ``array_distinct`` inside the row, so
no per-document grouping is needed, and every count is a partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.timeutil import utc_date, utc_hour


def distinct_tags(col: str = "hashtags"):
    """The distinct non-null hashtags of one document."""
    return F.array_distinct(F.filter(F.col(col), lambda t: t.isNotNull()))


def tag_counts(docs: DataFrame) -> DataFrame:
    """Per hashtag: documents holding it (``n_tweets``) and occurrences (``n_uses``)."""
    tags = F.filter(F.col("hashtags"), lambda t: t.isNotNull())
    per_doc = docs.select(tags.alias("tags")).select(
        F.explode(F.array_distinct("tags")).alias("hashtag"), "tags")
    uses = F.size(F.filter("tags", lambda t: t == F.col("hashtag")))
    return per_doc.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("n_tweets"), F.sum(uses).cast("long").alias("n_uses"))


def folded_counts(docs: DataFrame) -> DataFrame:
    """Per lower-cased hashtag: documents holding any spelling, and the spellings seen.

    Each document contributes its own sorted spellings of the folded tag; the per-tag set
    of such lists is bounded by the spellings that exist, not by the documents.
    """
    per_doc = docs.select(distinct_tags().alias("tags")).select(
        F.explode(F.array_distinct(F.transform("tags", F.lower))).alias("tag"), "tags")
    spellings = F.array_sort(F.filter("tags", lambda t: F.lower(t) == F.col("tag")))
    return per_doc.groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_tweets"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(spellings)))).alias("variants"))


def tag_sentiment(docs: DataFrame) -> DataFrame:
    """Per hashtag: documents holding it and their mean non-null sentiment."""
    return (docs.select(F.explode(distinct_tags()).alias("hashtag"), "sentimentScore")
            .groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_tweets"),
                                    F.avg("sentimentScore").alias("mean_sentiment")))


def tag_pairs(docs: DataFrame) -> DataFrame:
    """Every unordered pair of two different hashtags of each document, ``tag_a < tag_b``.

    Pairs are formed inside the row from the document's own sorted distinct tags, so the
    work per document is bounded by its own hashtag list.
    """
    tags = F.array_sort(distinct_tags())
    pairs = F.flatten(F.transform(
        tags, lambda a, i: F.transform(F.slice(tags, i + 2, F.greatest(F.size(tags), F.lit(1))),
                                       lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    return docs.select(F.explode(pairs).alias("p")).select("p.tag_a", "p.tag_b")


def cooccurrence(docs: DataFrame) -> DataFrame:
    """Documents holding both hashtags, for every pair that occurs."""
    return tag_pairs(docs).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n_tweets"))


def hourly_top_tags(docs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hashtags held by most documents in each UTC hour, ties by hashtag."""
    counts = (docs.where(F.col("timestamp").isNotNull())
              .select(utc_hour(F.col("timestamp")).alias("hour"), F.explode(distinct_tags()).alias("hashtag"))
              .groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("n_tweets")))
    w = Window.partitionBy("hour").orderBy(F.col("n_tweets").desc(), F.col("hashtag").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("hour", F.col("rank").cast("int"), "hashtag", "n_tweets"))


def approx_daily_tags(docs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Documents per UTC day and an HLL estimate of that day's distinct hashtags."""
    dated = docs.where(F.col("timestamp").isNotNull()).select(
        utc_date(F.col("timestamp")).alias("day"), "hashtags")
    n_docs = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n_tweets"))
    sketch = (dated.select("day", F.explode(distinct_tags()).alias("hashtag"))
              # The sketch skips empty strings, but an empty hashtag counts.
              .withColumn("hashtag", F.concat(F.lit("#"), "hashtag")).groupBy("day").agg(F.hll_sketch_estimate(
                  F.hll_sketch_agg("hashtag", lg_config_k)).alias("n_hashtags")))
    return (n_docs.join(sketch, "day", "left")
            .select("day", "n_tweets", F.coalesce("n_hashtags", F.lit(0)).cast("long").alias("n_hashtags")))


def approx_top_tags(docs: DataFrame, k: int = 10, candidates: int = 100, error: float = 0.001) -> DataFrame:
    """The ``k`` hashtags held by most documents, from one frequent-items sketch pass.

    ``approx_top_k`` keeps a bounded frequent-items sketch per task and merges them; counts are within
    about 3.5 times the uses of hashtags by the items tracked. As many are tracked as keep that below ``error``
    times the documents, up to the million that a sketch can hold. More candidates than ``k`` are taken so ties at
    the cut are ordered by hashtag.
    """
    size = docs.agg(F.sum(F.size(F.coalesce(distinct_tags(), F.array()))).alias("uses"), F.count(F.lit(1)).alias("docs")).first()
    max_items_tracked = min(1_000_000, max(10_000, math.ceil(4 / error * (size.uses or 0) / max(size.docs, 1))))
    top = (docs.select(F.explode(distinct_tags()).alias("hashtag"))
           .agg(F.expr(f"approx_top_k(hashtag, {int(candidates)}, {int(max_items_tracked)})")
                .alias("top")))
    items = top.select(F.inline("top")).toDF("hashtag", "est_tweets")
    w = Window.orderBy(F.col("est_tweets").desc(), F.col("hashtag").asc())
    return (items.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("rank").cast("int"), "hashtag", F.col("est_tweets").cast("long")))


def tag_lifespans(docs: DataFrame) -> DataFrame:
    """Per hashtag: first and last time it was used, documents holding it and active hours."""
    rows = docs.where(F.col("timestamp").isNotNull()).select(
        "timestamp", F.explode(distinct_tags()).alias("hashtag"))
    return rows.groupBy("hashtag").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("n_tweets"),
        F.count_distinct(utc_hour(F.col("timestamp"))).alias("active_hours"))
