"""Runs over the stored tweet collection: hashtag, sentiment and location reports, lookups."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.timeutil import utc_hour
from rivulet.operators import bursts
from rivulet.operators import geo_reports as GR
from rivulet.operators import graph
from rivulet.operators import hashtags as H
from rivulet.operators import lookups as L
from rivulet.operators import store_ops as SO
from rivulet.operators.dictionaries import load_lemma_dictionary
from rivulet.plans.tables import Tables
from rivulet.plans.sql_common import LEMMA_PAIRS_CTE, PROCESSED_DECODED_CTE, TEXT_TOKENS_CTE
from rivulet.plans.topic_runs import store_job_rows
from rivulet.plans.workspace import checkpoint_root

#: Parameters of the standard searches: the busiest day, the town's alert tag and its
#: most common point.
BUSY_DAY_START = datetime(2025, 9, 3, tzinfo=timezone.utc)
BUSY_DAY_END = datetime(2025, 9, 4, tzinfo=timezone.utc)
ALERT_TAG = "RiverAlert"
TOWN_POINT = (44.1732, -97.4419)
TOWN_BOX = (44.15, 44.20, -97.46, -97.42)
TOWN_RADIUS_KM = 2.0
SEARCH_TERMS = ("flood", "rescue")


def _docs(spark, folder) -> DataFrame:
    return Tables(spark, folder).stored_tweets


def hashtag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets and uses per exact hashtag."""
    return H.tag_counts(_docs(spark, folder))


def hashtag_counts_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets per hashtag with case ignored, with the spellings seen."""
    return H.folded_counts(_docs(spark, folder))


def sentiment_by_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets and mean sentiment per hashtag."""
    return H.tag_sentiment(_docs(spark, folder))


def hashtag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets holding both hashtags, for every pair that occurs."""
    return H.cooccurrence(_docs(spark, folder))


def trending_hashtags_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The five hashtags in most stored tweets of each UTC hour."""
    return H.hourly_top_tags(_docs(spark, folder), 5)


def approx_distinct_hashtags_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets per UTC day and an estimate of distinct hashtags used."""
    return H.approx_daily_tags(_docs(spark, folder))


def approx_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated ten hashtags in most stored tweets, from a bounded sketch."""
    return H.approx_top_tags(_docs(spark, folder), 10)


def hashtag_lifespan(spark: SparkSession, folder: str) -> DataFrame:
    """When each hashtag was first and last used, how widely and over how many hours."""
    return H.tag_lifespans(_docs(spark, folder))


def hashtag_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of hashtags linked through tweets carrying them together."""
    checkpoint_root(spark)
    return graph.components(_docs(spark, folder))


def sentiment_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets per UTC hour by sentiment, with the mean sentiment."""
    docs = _docs(spark, folder).where(F.col("timestamp").isNotNull())
    s = F.col("sentimentScore")
    return docs.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_tweets"),
        F.count(F.when(s == 1, 1)).alias("n_positive"),
        F.count(F.when(s == 0, 1)).alias("n_neutral"),
        F.count(F.when(s == -1, 1)).alias("n_negative"),
        F.avg(s).alias("mean_sentiment"))


def replay_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Contents stored under more than one id, with the ids."""
    return SO.replayed_contents(_docs(spark, folder))


def store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Contents whose count differs between the processed topic's geo tweets and the store."""
    return SO.reconcile(store_job_rows(spark, folder), _docs(spark, folder))


def geo_coordinate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets with a present but unusable location, and why."""
    return GR.coordinate_problems(_docs(spark, folder))


def geo_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets and mean sentiment per 0.01-degree grid cell."""
    return GR.grid_counts(_docs(spark, folder))


def tweet_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Where and when stored tweets pile up, joined across neighbouring cells and hours."""
    return GR.incidents(_docs(spark, folder))


def geo_hotspots_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The five busiest 0.01-degree cells of stored tweets on each UTC day."""
    return GR.daily_hotspots(_docs(spark, folder), 5)


def top_geo_points(spark: SparkSession, folder: str) -> DataFrame:
    """The ten exact locations with most stored tweets."""
    return GR.top_points(_docs(spark, folder), 10)


def lookup_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets posted on the busiest day, oldest first."""
    return L.time_range(_docs(spark, folder), BUSY_DAY_START, BUSY_DAY_END)


def lookup_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets carrying the alert tag, case-sensitively."""
    return L.hashtag(_docs(spark, folder), ALERT_TAG)


def lookup_time_hashtag(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets carrying the alert tag on the busiest day, oldest first."""
    return L.time_hashtag(_docs(spark, folder), BUSY_DAY_START, BUSY_DAY_END, ALERT_TAG)


def lookup_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets whose geo value is exactly the town's point."""
    return L.exact_geo(_docs(spark, folder), "Point", TOWN_POINT)


def lookup_geo_box(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets inside the town's box, with lat and lon."""
    return L.geo_box(_docs(spark, folder), *TOWN_BOX)


def lookup_geo_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets within 2 km of the town's point, with the distance."""
    return L.geo_radius(_docs(spark, folder), *TOWN_POINT, TOWN_RADIUS_KM)


def lookup_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets mentioning a flood or a rescue in any inflection."""
    t = Tables(spark, folder)
    return L.text_terms(t.stored_tweets, SEARCH_TERMS, load_lemma_dictionary(t.lemma_lines))


def hashtag_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a hashtag flared up against its own usual level."""
    return bursts.hashtag_bursts(Tables(spark, folder).stored_tweets)


# -- the same results stated in SQL (DuckDB dialect, tables as views by name) ------------

_HOUR = "to_timestamp(floor(epoch(\"timestamp\") / 3600) * 3600)"
_DAY = "CAST(to_timestamp(floor(epoch(\"timestamp\") / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE)"
_USABLE = """geo IS NOT NULL AND geo.coordinates IS NOT NULL AND len(geo.coordinates) = 2
  AND geo.coordinates[1] IS NOT NULL AND geo.coordinates[2] IS NOT NULL
  AND geo.coordinates[1] BETWEEN -90 AND 90 AND geo.coordinates[2] BETWEEN -180 AND 180
  AND NOT (geo.coordinates[1] = 0 AND geo.coordinates[2] = 0)"""
_DOC = '_id, text, "timestamp", geo, hashtags, sentimentScore'

HASHTAG_COUNTS_SQL = """
WITH u AS (SELECT _id, unnest(hashtags) AS hashtag FROM stored_tweets)
SELECT hashtag, count(DISTINCT _id) AS n_tweets, count(*) AS n_uses
FROM u WHERE hashtag IS NOT NULL GROUP BY hashtag
"""

HASHTAG_COUNTS_FOLDED_SQL = """
WITH u AS (SELECT _id, unnest(hashtags) AS h FROM stored_tweets)
SELECT lower(h) AS tag, count(DISTINCT _id) AS n_tweets, list_sort(list(DISTINCT h)) AS variants
FROM u WHERE h IS NOT NULL GROUP BY lower(h)
"""

SENTIMENT_BY_HASHTAG_SQL = """
WITH u AS (SELECT sentimentScore, unnest(list_distinct(hashtags)) AS hashtag FROM stored_tweets)
SELECT hashtag, count(*) AS n_tweets, avg(sentimentScore) AS mean_sentiment FROM u GROUP BY hashtag
"""

HASHTAG_COOCCURRENCE_SQL = """
WITH t AS (SELECT _id, unnest(list_distinct(hashtags)) AS tag FROM stored_tweets)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_tweets
FROM t a JOIN t b ON a._id = b._id AND a.tag < b.tag GROUP BY 1, 2
"""

TRENDING_HASHTAGS_HOURLY_SQL = f"""
WITH t AS (SELECT {_HOUR} AS hour, unnest(list_distinct(hashtags)) AS hashtag
           FROM stored_tweets WHERE "timestamp" IS NOT NULL),
c AS (SELECT hour, hashtag, count(*) AS n_tweets FROM t GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n_tweets DESC, hashtag) AS rank FROM c)
SELECT hour, CAST(rank AS INTEGER) AS rank, hashtag, n_tweets FROM r WHERE rank <= 5
"""

SENTIMENT_BY_HOUR_SQL = f"""
SELECT {_HOUR} AS hour, count(*) AS n_tweets,
       count(*) FILTER (sentimentScore = 1) AS n_positive, count(*) FILTER (sentimentScore = 0) AS n_neutral,
       count(*) FILTER (sentimentScore = -1) AS n_negative, avg(sentimentScore) AS mean_sentiment
FROM stored_tweets WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

HASHTAG_CLUSTERS_SQL = """
WITH RECURSIVE t AS (SELECT _id, unnest(list_distinct(hashtags)) AS tag FROM stored_tweets),
e AS (SELECT DISTINCT a.tag AS src, b.tag AS dst FROM t a JOIN t b ON a._id = b._id AND a.tag <> b.tag),
reach(tag, other) AS (
  SELECT DISTINCT tag, tag FROM t
  UNION
  SELECT reach.tag, e.dst FROM reach JOIN e ON e.src = reach.other),
comp AS (SELECT tag, min(other) AS component FROM reach GROUP BY tag)
SELECT tag AS hashtag, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""

REPLAY_DUPLICATE_REPORT_SQL = """
SELECT text, "timestamp", geo, hashtags, sentimentScore, count(*) AS n_docs, list_sort(list(_id)) AS ids
FROM stored_tweets GROUP BY ALL HAVING count(*) >= 2
"""

GEO_COORDINATE_CHECK_SQL = """
SELECT * FROM (
  SELECT _id, CASE
    WHEN geo.coordinates IS NULL THEN 'no_coordinates'
    WHEN len(geo.coordinates) <> 2 THEN 'wrong_length'
    WHEN geo.coordinates[1] IS NULL OR geo.coordinates[2] IS NULL THEN 'null_element'
    WHEN NOT (geo.coordinates[1] BETWEEN -90 AND 90) OR NOT (geo.coordinates[2] BETWEEN -180 AND 180)
      THEN 'out_of_range'
    WHEN geo.coordinates[1] = 0 AND geo.coordinates[2] = 0 THEN 'zero_point'
    WHEN geo."type" IS DISTINCT FROM 'Point' THEN 'bad_type' END AS problem
  FROM stored_tweets WHERE geo IS NOT NULL) WHERE problem IS NOT NULL
"""

GEO_GRID_COUNTS_SQL = f"""
SELECT CAST(floor(geo.coordinates[1] * 100) AS BIGINT) AS cell_lat,
       CAST(floor(geo.coordinates[2] * 100) AS BIGINT) AS cell_lon,
       count(*) AS n_tweets, avg(sentimentScore) AS mean_sentiment
FROM stored_tweets WHERE {_USABLE} GROUP BY 1, 2
"""

TOP_GEO_POINTS_SQL = f"""
WITH c AS (SELECT geo.coordinates[1] AS lat, geo.coordinates[2] AS lon, count(*) AS n_tweets
           FROM stored_tweets WHERE {_USABLE} GROUP BY 1, 2)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY n_tweets DESC, lat, lon) AS INTEGER) AS rank,
                      lat, lon, n_tweets FROM c) WHERE rank <= 10
"""

LOOKUP_TIME_RANGE_SQL = f"""
SELECT {_DOC} FROM stored_tweets
WHERE "timestamp" >= TIMESTAMPTZ '2025-09-03 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-09-04 00:00:00+00'
ORDER BY "timestamp"
"""

LOOKUP_HASHTAG_SQL = f"SELECT {_DOC} FROM stored_tweets WHERE list_contains(hashtags, 'RiverAlert')"

LOOKUP_TIME_HASHTAG_SQL = f"""
SELECT {_DOC} FROM stored_tweets
WHERE list_contains(hashtags, 'RiverAlert')
  AND "timestamp" >= TIMESTAMPTZ '2025-09-03 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2025-09-04 00:00:00+00'
ORDER BY "timestamp"
"""

LOOKUP_GEO_SQL = f"""
SELECT {_DOC} FROM stored_tweets
WHERE geo."type" = 'Point' AND geo.coordinates = [44.1732, -97.4419]::DOUBLE[]
"""

LOOKUP_GEO_BOX_SQL = f"""
SELECT {_DOC}, geo.coordinates[1] AS lat, geo.coordinates[2] AS lon FROM stored_tweets
WHERE {_USABLE} AND geo.coordinates[1] BETWEEN 44.15 AND 44.20 AND geo.coordinates[2] BETWEEN -97.46 AND -97.42
"""

LOOKUP_GEO_RADIUS_SQL = f"""
SELECT * FROM (
  SELECT {_DOC}, round(2 * 6371.0 * asin(least(1.0, sqrt(
      pow(sin(radians(geo.coordinates[1] - 44.1732) / 2), 2)
      + cos(radians(44.1732)) * cos(radians(geo.coordinates[1]))
        * pow(sin(radians(geo.coordinates[2] - (-97.4419)) / 2), 2)))), 9) AS distance_km
  FROM stored_tweets WHERE {_USABLE}) WHERE distance_km <= 2.0
"""

LOOKUP_TEXT_SQL = "WITH " + LEMMA_PAIRS_CTE + """,
texts AS (SELECT _id AS id, text FROM stored_tweets
          UNION ALL SELECT NULL, t FROM (VALUES ('flood'), ('rescue')) v(t)),""" + TEXT_TOKENS_CTE + f"""
SELECT {_DOC} FROM stored_tweets
WHERE _id IN (SELECT id FROM tlem WHERE id IS NOT NULL
              AND w IN (SELECT w FROM tlem WHERE id IS NULL))
"""

DOCUMENT_SINK_SQL = f"""
SELECT {_DOC}, {_DAY} AS event_date FROM stored_tweets
"""

STREAM_HASHTAG_TOTALS_SQL = "WITH " + PROCESSED_DECODED_CTE + """,
tags AS (SELECT unnest(list_distinct(hashtags)) AS hashtag FROM pdec WHERE k = 'geo_tweets')
SELECT hashtag, count(*) AS n_tweets FROM tags GROUP BY hashtag
"""

HASHTAG_LIFESPAN_SQL = f"""
WITH t AS (SELECT "timestamp", unnest(list_distinct(hashtags)) AS hashtag
           FROM stored_tweets WHERE "timestamp" IS NOT NULL)
SELECT hashtag, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS n_tweets,
       count(DISTINCT {_HOUR}) AS active_hours
FROM t GROUP BY hashtag
"""

GEO_HOTSPOTS_DAILY_SQL = f"""
WITH c AS (SELECT {_DAY} AS day, CAST(floor(geo.coordinates[1] * 100) AS BIGINT) AS cell_lat,
                  CAST(floor(geo.coordinates[2] * 100) AS BIGINT) AS cell_lon, count(*) AS n_tweets
           FROM stored_tweets WHERE {_USABLE} AND "timestamp" IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_tweets DESC, cell_lat, cell_lon) AS rank
      FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, cell_lat, cell_lon, n_tweets FROM r WHERE rank <= 5
"""
