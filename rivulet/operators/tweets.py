"""Tweet operators: hashtags, creation time, enrichment, projection and geo routing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.functions.times import parse_created_at
from rivulet.operators.records import decode_records
from rivulet.operators.text_model import SentimentModel


def extract_hashtags(tweets: DataFrame, out: str = "hashtags") -> DataFrame:
    """Texts of the hashtag entities in entity order; case and repeats kept."""
    return tweets.withColumn(out, F.col("entities.hashtags.text"))


def with_timestamp(tweets: DataFrame, out: str = "timestamp") -> DataFrame:
    """Instant of ``created_at``, null when it is not in the tweet date format."""
    return tweets.withColumn(out, parse_created_at(F.col("created_at")))


def output_projection(enriched: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Exactly the processed tweet columns, in order, after any kept identity columns."""
    return enriched.select(*keep, *schemas.PROCESSED_COLUMNS)


def enrich_tweets(envelopes: DataFrame, model: SentimentModel,
                  keep: Sequence[str] = ()) -> DataFrame:
    """Decode raw messages and add hashtags, timestamp and integer sentiment.

    One row per message, none dropped: junk, notices and null values give null text and
    geo and a sentiment of 0. Works alike on a table and a stream.
    """
    tweets = decode_records(envelopes, schemas.RAW_TWEET, keep)
    tweets = with_timestamp(extract_hashtags(tweets))
    tweets = model.with_sentiment(tweets, "text", "sentimentScore", id_cols=keep)
    return output_projection(tweets, keep)


def filter_geo(tweets: DataFrame) -> DataFrame:
    """Tweets whose ``geo`` struct is present, whatever its content."""
    return tweets.where(F.col("geo").isNotNull())


def filter_non_geo(tweets: DataFrame) -> DataFrame:
    """The exact complement of :func:`filter_geo`."""
    return tweets.where(F.col("geo").isNull())


def route_key(tweets: DataFrame) -> DataFrame:
    """Add ``key``: 'geo_tweets' when ``geo`` is present, else 'non_geo_tweets'.

    One projection over one scan; equal to :func:`union_routes` without reading the
    input twice.
    """
    return tweets.withColumn(
        "key",
        F.when(F.col("geo").isNotNull(), F.lit(schemas.GEO_KEY)).otherwise(F.lit(schemas.NON_GEO_KEY)),
    )


def union_routes(tweets: DataFrame) -> DataFrame:
    """Geo and non-geo branches, each tagged with its key, combined by position."""
    geo = filter_geo(tweets).withColumn("key", F.lit(schemas.GEO_KEY))
    non_geo = filter_non_geo(tweets).withColumn("key", F.lit(schemas.NON_GEO_KEY))
    return geo.union(non_geo)
