"""Runs of the decode and enrichment chain over the raw topic table, one row per message.

Each function takes a Spark session and a folder of tables and returns a DataFrame keyed by
the message's ``partition`` and ``offset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.functions import records as R
from rivulet.functions import sentiment as S
from rivulet.functions import text as X
from rivulet.functions.times import parse_created_at as created_instant
from rivulet.functions.timeutil import utc_date
from rivulet.operators import records as RC
from rivulet.operators import tweets as TW
from rivulet.operators.field_profile import field_profile
from rivulet.operators.records import MESSAGE_ID, with_computed
from rivulet.plans.jobs import processed_messages, store_rows
from rivulet.plans.sql_common import RAW_DECODED_CTE, TEXT_CHAIN_CTE
from rivulet.plans.tables import Tables

ID = list(MESSAGE_ID)


def _raw_tweets(spark, folder) -> DataFrame:
    return RC.decode_records(Tables(spark, folder).raw_records, schemas.RAW_TWEET, ID)


def envelope_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Raw message key and value as text, identified by partition and offset."""
    return RC.envelope_cast(Tables(spark, folder).raw_records, ID)


def dump_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and JSON type that the dump lines hold, and whether the raw tweet schema reads the field."""
    return field_profile(Tables(spark, folder).tweet_lines, schemas.RAW_TWEET)


def parse_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw value parsed with the raw tweet schema; no message dropped."""
    return _raw_tweets(spark, folder)


def extract_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag entity texts of each raw tweet, order, case and repeats kept."""
    return TW.extract_hashtags(_raw_tweets(spark, folder)).select(*ID, "hashtags")


def parse_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw tweet's ``created_at`` and its instant, null when off-format."""
    return _raw_tweets(spark, folder).select(
        *ID, "created_at", created_instant(F.col("created_at")).alias("created"))


def enrich_tweets(spark: SparkSession, folder: str, tie: str = S.POSITIVE) -> DataFrame:
    """Every raw message enriched: text, timestamp, geo, hashtags, sentimentScore."""
    t = Tables(spark, folder)
    return TW.enrich_tweets(t.raw_records, t.model(tie), ID)


def output_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched tweets reduced to exactly the processed tweet columns."""
    return TW.output_projection(enrich_tweets(spark, folder), ID)


def filter_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched tweets that carry a location struct."""
    return TW.filter_geo(enrich_tweets(spark, folder))


def filter_non_geo(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched tweets without a location struct."""
    return TW.filter_non_geo(enrich_tweets(spark, folder))


def route_key(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched tweets tagged with their route key."""
    return TW.route_key(enrich_tweets(spark, folder))


def union_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Geo and non-geo branches, each tagged, combined by position."""
    return TW.union_routes(enrich_tweets(spark, folder))


def encode_key_value(spark: SparkSession, folder: str) -> DataFrame:
    """Routed enriched tweets serialised as keyed JSON."""
    t = Tables(spark, folder)
    return processed_messages(t.raw_records, t.model(), ID)


def daily_geo_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day of tweet time: messages, how many carry a location, and the mean
    sentiment of geo and non-geo tweets, to see whether located tweets differ in mood."""
    enriched = enrich_tweets(spark, folder).where(F.col("timestamp").isNotNull())
    geo = F.col("geo").isNotNull()
    return enriched.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(geo, 1)).alias("n_geo"),
        F.avg(F.when(geo, F.col("sentimentScore"))).alias("mean_sentiment_geo"),
        F.avg(F.when(~geo, F.col("sentimentScore"))).alias("mean_sentiment_non_geo"))


def author_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per author account of raw tweets: messages, negative ones and mean sentiment.

    The author id is parsed beside the enrichment and carried through it, so the report is
    one pass over the topic and one aggregation (partial, so a heavy poster is pre-counted).
    """
    t = Tables(spark, folder)
    raw = with_computed(t.raw_records, ID + ["key", "value"],
                        user_id=R.decode(R.as_text("value"), schemas.TWEET_IDENTITY)["user"]["id"])
    enriched = TW.enrich_tweets(raw.where(F.col("user_id").isNotNull()), t.model(), ID + ["user_id"])
    return enriched.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("sentimentScore") == -1, 1)).alias("n_negative"),
        F.avg("sentimentScore").alias("mean_sentiment"))


def mention_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts mentioned in raw tweets (lower-cased @tokens): occurrences and messages."""
    mentions = tokenize(spark, folder).select(
        F.filter(X.lower_all(F.col("tokens")), lambda w: w.startswith("@")).alias("m"))
    per_msg = mentions.select(F.explode(F.array_distinct("m")).alias("mention"), "m").select(
        "mention", F.size(F.filter("m", lambda x: x == F.col("mention"))).alias("n"))
    return per_msg.groupBy("mention").agg(F.sum("n").cast("long").alias("n_mentions"),
                                          F.count(F.lit(1)).alias("n_messages"))


# -- text chain ------------------------------------------------------------------------

def assemble_document(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw tweet's whole text as one document."""
    return _raw_tweets(spark, folder).select(*ID, X.assemble_document(F.col("text")).alias("document"))


def split_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences of each tweet document."""
    return assemble_document(spark, folder).select(
        *ID, X.split_sentences(F.col("document")).alias("sentences"))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Word, hashtag, mention and URL tokens of each tweet, sentence by sentence."""
    return split_sentences(spark, folder).select(*ID, X.tokenize(F.col("sentences")).alias("tokens"))


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary lemma of every token of each tweet."""
    model = Tables(spark, folder).model()
    return model.with_lemmas(tokenize(spark, folder), "tokens", "lemmas", ID).select(*ID, "lemmas")


def detect_sentiment(spark: SparkSession, folder: str, tie: str = S.POSITIVE) -> DataFrame:
    """Lexicon score of each tweet, its label and the label list."""
    model = Tables(spark, folder).model(tie)
    scored = model.with_score(tokenize(spark, folder), "tokens", "score", ID)
    lab = S.label(F.col("score"), tie)
    return scored.select(*ID, "score", lab.alias("label"), S.labels(lab).alias("labels"))


def sentiment_to_int(spark: SparkSession, folder: str) -> DataFrame:
    """Label lists mapped to -1, 0 or 1."""
    return detect_sentiment(spark, folder).select(
        *ID, S.sentiment_to_int(F.col("labels")).alias("sentimentScore"))


def score_sentiment(spark: SparkSession, folder: str, tie: str = S.POSITIVE) -> DataFrame:
    """Text to integer sentiment in one step, one row per message."""
    model = Tables(spark, folder).model(tie)
    return model.with_sentiment(_raw_tweets(spark, folder), "text", "sentimentScore", ID).select(
        *ID, "text", "sentimentScore")


# -- dump lines ------------------------------------------------------------------------

def _line_messages(spark, folder) -> DataFrame:
    lines = Tables(spark, folder).tweet_lines
    return lines.select("path", "line_no", F.lit(None).cast("binary").alias("key"),
                        F.col("value").cast("binary").alias("value"))


def struct_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Every dump line decoded with the raw schema, parsed fields as top-level columns."""
    return RC.decode_records(_line_messages(spark, folder), schemas.RAW_TWEET, ["path", "line_no"])


def geo_tweet_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocated tweets of the dump lines: when, which hashtags, what sentiment.

    Each line goes the full way: enriched, routed and encoded as stage two publishes it,
    kept by its geo key and decoded as stage three stores it.
    """
    keep = ["path", "line_no"]
    published = processed_messages(_line_messages(spark, folder), Tables(spark, folder).model(), keep)
    return store_rows(published, keep).drop("event_date")


# -- the same results stated in SQL (DuckDB dialect, tables as views by name) ------------

TEXT_SQL_HEAD = "WITH " + TEXT_CHAIN_CTE

ASSEMBLE_DOCUMENT_SQL = TEXT_SQL_HEAD + ' SELECT "partition", "offset", text AS document FROM dec'

SPLIT_SENTENCES_SQL = TEXT_SQL_HEAD + ' SELECT "partition", "offset", sentences FROM sent'

TOKENIZE_SQL = TEXT_SQL_HEAD + ' SELECT "partition", "offset", tokens FROM tok'

LEMMATIZE_SQL = TEXT_SQL_HEAD + ' SELECT "partition", "offset", lemmas FROM lemmatized'

_LABEL = "CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' WHEN score = 0 THEN 'positive' END"

DETECT_SENTIMENT_SQL = TEXT_SQL_HEAD + f"""
SELECT "partition", "offset", score, {_LABEL} AS label,
       CASE WHEN score IS NULL THEN []::VARCHAR[] ELSE [{_LABEL}] END AS labels FROM scored
"""

_INT = "CAST(CASE WHEN score > 0 THEN 1 WHEN score < 0 THEN -1 WHEN score = 0 THEN 1 ELSE 0 END AS INTEGER)"

SENTIMENT_TO_INT_SQL = TEXT_SQL_HEAD + f' SELECT "partition", "offset", {_INT} AS sentimentScore FROM scored'

SCORE_SENTIMENT_SQL = TEXT_SQL_HEAD + f' SELECT "partition", "offset", text, {_INT} AS sentimentScore FROM scored'

EXTRACT_HASHTAGS_SQL = "WITH " + RAW_DECODED_CTE + """
SELECT "partition", "offset", hashtags FROM dec
"""

LEXICON_TERM_HITS_SQL = TEXT_SQL_HEAD + """,
per_term AS (SELECT term, count(*) AS n_matches, count(DISTINCT ("partition", "offset")) AS n_messages
             FROM hits GROUP BY term)
SELECT x.term, x.class, coalesce(p.n_matches, 0) AS n_matches, coalesce(p.n_messages, 0) AS n_messages
FROM lexicon x LEFT JOIN per_term p USING (term)
"""

UNKNOWN_TOKEN_COUNTS_SQL = TEXT_SQL_HEAD + r""",
lowered AS (SELECT "partition", "offset", lower(token) AS token FROM pos),
known AS (SELECT form AS w FROM lemmas UNION SELECT lemma FROM lemmas
          UNION SELECT term FROM lexicon WHERE NOT contains(term, ' '))
SELECT token, count(*) AS n_occurrences, count(DISTINCT ("partition", "offset")) AS n_messages
FROM lowered
WHERE token NOT IN (SELECT w FROM known) AND NOT regexp_matches(token, '^(http|#|@)')
  AND regexp_matches(token, '\p{L}')
GROUP BY token
"""

_ENRICHED = f"""
SELECT d."partition", d."offset", d.text, d.created AS "timestamp", d.geo, d.hashtags,
       {_INT} AS sentimentScore
FROM created d JOIN scored s USING ("partition", "offset")
"""

ENRICH_TWEETS_SQL = TEXT_SQL_HEAD + "," + "enriched AS (" + _ENRICHED + ") SELECT * FROM enriched"

FILTER_GEO_SQL = ENRICH_TWEETS_SQL + " WHERE geo IS NOT NULL"

FILTER_NON_GEO_SQL = ENRICH_TWEETS_SQL + " WHERE geo IS NULL"

ROUTE_KEY_SQL = TEXT_SQL_HEAD + ", enriched AS (" + _ENRICHED + """)
SELECT *, CASE WHEN geo IS NOT NULL THEN 'geo_tweets' ELSE 'non_geo_tweets' END AS "key" FROM enriched
"""

PARSE_RAW_JSON_SQL = "WITH " + RAW_DECODED_CTE + """
SELECT "partition", "offset", text, created_at,
  CASE WHEN is_obj AND json_type(v, '$.entities') = 'OBJECT' THEN
    {'hashtags': CASE WHEN json_type(v, '$.entities.hashtags') = 'ARRAY' THEN
       list_transform(json_extract(v, '$.entities.hashtags[*]'), lambda h: {
         'text': json_extract_string(h, '$.text'),
         'indices': TRY_CAST(json_extract(h, '$.indices') AS INTEGER[])}) END} END AS entities,
  geo
FROM dec
"""

STREAM_ROUTE_COUNTS_SQL = TEXT_SQL_HEAD + ", enriched AS (" + _ENRICHED + """)
SELECT CASE WHEN geo IS NOT NULL THEN 'geo_tweets' ELSE 'non_geo_tweets' END AS "key",
       to_timestamp(floor(epoch("timestamp") / 3600) * 3600) AS hour, count(*) AS n_messages
FROM enriched GROUP BY ALL
"""

JSONL_SCAN_SQL = """
SELECT path, line_no, regexp_replace(value, '\r$', '') AS value FROM tweet_lines
"""

RAW_PUBLISH_SQL = "SELECT CAST(NULL AS BLOB) AS \"key\", encode(value) AS value FROM tweet_lines"

PUBLISH_TWEET_FILES_SQL = """
SELECT CAST(NULL AS BLOB) AS "key", encode(regexp_replace(value, '\r$', '')) AS value FROM tweet_lines
"""

STRUCT_FLATTEN_SQL = r"""
WITH l AS (SELECT path, line_no, value AS v,
             CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
           FROM tweet_lines)
SELECT path, line_no,
  CASE WHEN is_obj THEN json_extract_string(v, '$.text') END AS text,
  CASE WHEN is_obj THEN json_extract_string(v, '$.created_at') END AS created_at,
  CASE WHEN is_obj AND json_type(v, '$.entities') = 'OBJECT' THEN
    {'hashtags': CASE WHEN json_type(v, '$.entities.hashtags') = 'ARRAY' THEN
       list_transform(json_extract(v, '$.entities.hashtags[*]'), lambda h: {
         'text': json_extract_string(h, '$.text'),
         'indices': TRY_CAST(json_extract(h, '$.indices') AS INTEGER[])}) END} END AS entities,
  CASE WHEN is_obj AND json_type(v, '$.geo') = 'OBJECT' THEN {'type': json_extract_string(v, '$.geo.type'),
       'coordinates': TRY_CAST(json_extract(v, '$.geo.coordinates') AS DOUBLE[])} END AS geo
FROM l
"""

DAILY_GEO_SHARE_SQL = TEXT_SQL_HEAD + ", enriched AS (" + _ENRICHED + """)
SELECT CAST(to_timestamp(floor(epoch("timestamp") / 86400) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS n_messages, count(*) FILTER (geo IS NOT NULL) AS n_geo,
       avg(sentimentScore) FILTER (geo IS NOT NULL) AS mean_sentiment_geo,
       avg(sentimentScore) FILTER (geo IS NULL) AS mean_sentiment_non_geo
FROM enriched WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

MENTION_COUNTS_SQL = TEXT_SQL_HEAD + """
SELECT lower(token) AS mention, count(*) AS n_mentions, count(DISTINCT ("partition", "offset")) AS n_messages
FROM pos WHERE starts_with(lower(token), '@') GROUP BY 1
"""

AUTHOR_SENTIMENT_SQL = TEXT_SQL_HEAD + f""",
per_msg AS (SELECT d.user_id, {_INT} AS sentimentScore
            FROM dec d JOIN scored s USING ("partition", "offset") WHERE d.user_id IS NOT NULL)
SELECT user_id, count(*) AS n_messages, count(*) FILTER (sentimentScore = -1) AS n_negative,
       avg(sentimentScore) AS mean_sentiment
FROM per_msg GROUP BY user_id
"""
