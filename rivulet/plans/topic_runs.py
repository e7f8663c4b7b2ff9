"""Runs over the raw and processed topic tables: decoding, quality, dedupe and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.functions import records as R
from rivulet.functions.timeutil import utc_hour
from rivulet.operators import influence
from rivulet.operators import quality as Q
from rivulet.operators import records as RC
from rivulet.operators.records import MESSAGE_ID
from rivulet.plans.jobs import store_rows
from rivulet.plans.sql_common import PROCESSED_DECODED_CTE, QUARANTINE_CTE, RAW_DECODED_CTE
from rivulet.plans.tables import Tables
from rivulet.sources.topics import read_topic

ID = list(MESSAGE_ID)


# -- processed topic -------------------------------------------------------------------

def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Processed messages decoded with the processed tweet schema into flat rows."""
    return RC.decode_records(Tables(spark, folder).processed_records, schemas.PROCESSED_TWEET, ID)


def parse_processed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each processed value parsed into one ``tweet`` struct."""
    cast = RC.envelope_cast(Tables(spark, folder).processed_records, ID)
    return RC.parse_values(cast, schemas.PROCESSED_TWEET, ID, "tweet")


def filter_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Processed messages keyed exactly 'geo_tweets', undecoded."""
    return RC.envelope_cast(RC.filter_by_key(Tables(spark, folder).processed_records), ID)


def store_job_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows stage three stores for the whole processed topic, as one batch."""
    return store_rows(Tables(spark, folder).processed_records, ID)


def account_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts weighed by their place in the mention network of all raw tweets."""
    return influence.account_influence(Tables(spark, folder).raw_records)


def hourly_tweet_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Processed messages per UTC hour of tweet time and route key."""
    t = Tables(spark, folder)
    tweet = R.decode_processed(R.as_text("value"))
    return (t.processed_records
            .select(utc_hour(tweet.getField("timestamp")).alias("hour"), R.as_text("key").alias("route"))
            .groupBy("hour", "route").agg(F.count(F.lit(1)).alias("n_messages")))


def processed_key_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Processed messages whose key is unknown or disagrees with the value's location."""
    t = Tables(spark, folder)
    key = R.as_text("key")
    has_geo = R.decode_processed(R.as_text("value")).getField("geo").isNotNull()
    problem = (F.when(~F.coalesce(key.isin(schemas.GEO_KEY, schemas.NON_GEO_KEY), F.lit(False)),
                      F.lit("unknown_key"))
               .when((key == schemas.GEO_KEY) & ~has_geo, F.lit("geo_key_without_geo"))
               .when((key == schemas.NON_GEO_KEY) & has_geo, F.lit("non_geo_key_with_geo")))
    return (t.processed_records
            .select(*ID, key.alias("key_text"), has_geo.alias("has_geo"), problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def topic_source(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic read from its earliest offset: all seven envelope columns."""
    return read_topic(spark, Tables(spark, folder).path("raw_records"), topic=schemas.RAW_TOPIC)


# -- raw topic quality -------------------------------------------------------------------

def raw_record_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages per quarantine reason, and 'ok' for clean ones."""
    return Q.defect_summary(Tables(spark, folder).raw_records)


def stream_notice_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deletion and rate-limit notices per kind and UTC day."""
    return Q.notice_counts(Tables(spark, folder).raw_records)


def late_tweet_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tweets that reached the topic more than an hour after posting."""
    return Q.late_tweets(Tables(spark, folder).raw_records, 3600.0)


def ingest_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of posting: median and tail delays from posting to the raw topic."""
    return Q.delay_quantiles(Tables(spark, folder).raw_records)


def dedupe_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct raw value: its earliest copy and the number of copies."""
    return Q.dedupe_values(Tables(spark, folder).raw_records)


def dedupe_tweets_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tweet id: its earliest message and the number of copies."""
    return Q.dedupe_by_tweet_id(Tables(spark, folder).raw_records)


def tweets_per_author(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and distinct tweets per author account."""
    return Q.author_activity(Tables(spark, folder).raw_records)


def approx_distinct_authors_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with an author per UTC day and an estimate of distinct authors."""
    return Q.approx_daily_authors(Tables(spark, folder).raw_records)


# -- the same results stated in SQL (DuckDB dialect, tables as views by name) ------------

ENVELOPE_CAST_SQL = """
SELECT "partition", "offset", decode("key") AS "key", decode(value) AS value FROM raw_records
"""

FILTER_BY_KEY_SQL = """
SELECT "partition", "offset", decode("key") AS "key", decode(value) AS value
FROM processed_records WHERE decode("key") = 'geo_tweets'
"""

QUARANTINE_RAW_RECORDS_SQL = "WITH " + QUARANTINE_CTE + """
SELECT "partition", "offset", reason, v AS value FROM reasons WHERE reason IS NOT NULL
"""

RAW_RECORD_DEFECTS_SQL = "WITH " + QUARANTINE_CTE + """
SELECT coalesce(reason, 'ok') AS reason, count(*) AS n_messages FROM reasons GROUP BY 1
"""

STREAM_NOTICE_COUNTS_SQL = "WITH " + RAW_DECODED_CTE + """,
k AS (SELECT CASE WHEN is_obj AND json_exists(v, '$.delete') THEN 'delete'
                  WHEN is_obj AND json_exists(v, '$.limit') THEN 'limit' END AS kind,
             CAST(to_timestamp(floor(epoch("timestamp") / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day
      FROM obj)
SELECT kind, day, count(*) AS n_messages FROM k WHERE kind IS NOT NULL GROUP BY ALL
"""

LATE_TWEET_REPORT_SQL = "WITH " + RAW_DECODED_CTE + """
SELECT "partition", "offset", created, "timestamp" AS arrived,
       (epoch_us("timestamp") - epoch_us(created)) / 1e6 AS delay_seconds
FROM created WHERE created IS NOT NULL AND (epoch_us("timestamp") - epoch_us(created)) / 1e6 > 3600
"""

PARSE_CREATED_AT_SQL = "WITH " + RAW_DECODED_CTE + """
SELECT "partition", "offset", created_at, created FROM created
"""

DEDUPE_RAW_RECORDS_SQL = """
SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
       value, count(*) AS n_copies
FROM raw_records GROUP BY value
"""

DEDUPE_TWEETS_BY_ID_SQL = "WITH " + RAW_DECODED_CTE + """
SELECT tweet_id, arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset", count(*) AS n_copies
FROM dec WHERE tweet_id IS NOT NULL GROUP BY tweet_id
"""

TWEETS_PER_AUTHOR_SQL = "WITH " + RAW_DECODED_CTE + """
SELECT user_id, count(*) AS n_messages, count(DISTINCT tweet_id) AS n_tweets
FROM dec WHERE user_id IS NOT NULL GROUP BY user_id
"""

HOURLY_TWEET_VOLUME_SQL = "WITH " + PROCESSED_DECODED_CTE + """
SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, k AS route, count(*) AS n_messages
FROM pdec GROUP BY ALL
"""

PROCESSED_KEY_MISMATCH_SQL = "WITH " + PROCESSED_DECODED_CTE + """
SELECT * FROM (
  SELECT "partition", "offset", k AS key_text, has_geo, CASE
    WHEN k IS NULL OR k NOT IN ('geo_tweets', 'non_geo_tweets') THEN 'unknown_key'
    WHEN k = 'geo_tweets' AND NOT has_geo THEN 'geo_key_without_geo'
    WHEN k = 'non_geo_tweets' AND has_geo THEN 'non_geo_key_with_geo' END AS problem
  FROM pdec) WHERE problem IS NOT NULL
"""

DECODE_RECORDS_SQL = "WITH " + PROCESSED_DECODED_CTE + """
SELECT "partition", "offset", text, ts AS "timestamp", geo, hashtags, sentimentScore FROM pdec
"""

PARSE_PROCESSED_JSON_SQL = "WITH " + PROCESSED_DECODED_CTE + """
SELECT "partition", "offset",
       CASE WHEN v IS NOT NULL THEN {'text': text, 'timestamp': ts, 'geo': geo, 'hashtags': hashtags,
                                     'sentimentScore': sentimentScore} END AS tweet
FROM pdec
"""

STORE_JOB_SQL = "WITH " + PROCESSED_DECODED_CTE + """
SELECT "partition", "offset", text, ts AS "timestamp", geo, hashtags, sentimentScore,
       CAST(to_timestamp(floor(epoch(ts) / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS event_date
FROM pdec WHERE k = 'geo_tweets'
"""

STORE_RECONCILIATION_SQL = "WITH " + PROCESSED_DECODED_CTE + """,
topic_side AS (SELECT text, ts AS "timestamp", geo, hashtags, sentimentScore, 1 AS t, 0 AS s
               FROM pdec WHERE k = 'geo_tweets'),
both_sides AS (SELECT * FROM topic_side
               UNION ALL SELECT text, "timestamp", geo, hashtags, sentimentScore, 0, 1 FROM stored_tweets)
SELECT text, "timestamp", geo, hashtags, sentimentScore, sum(t) AS n_topic, sum(s) AS n_store
FROM both_sides GROUP BY ALL HAVING sum(t) <> sum(s)
"""

TOPIC_SOURCE_SQL = """
SELECT "key", value, topic, "partition", "offset", "timestamp", timestampType FROM raw_records
"""

TOPIC_SINK_SQL = """
SELECT "key", value FROM processed_records WHERE value IS NOT NULL
"""
