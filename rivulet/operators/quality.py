"""Raw message quality: quarantine reasons, notices, delays, copies and authors.

Every report is an aggregation with map-side partial aggregation, so a hot key (one
account, one repeated value, one busy day) is pre-aggregated in every task before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.functions import records as R
from rivulet.functions.times import parse_created_at
from rivulet.functions.timeutil import seconds_between, utc_date
from rivulet.operators.records import with_computed

#: Quarantine reasons, in the order they are tested.
REASONS = ["null_value", "malformed", "notice", "no_text", "bad_created_at"]


def with_quarantine_reason(envelopes: DataFrame) -> DataFrame:
    """Add ``reason``: the first test a raw message fails, null for a usable tweet.

    The value is parsed once per row (see :func:`rivulet.operators.records.with_computed`), and every
    test reads the result.
    """
    parsed = with_computed(envelopes, __found=R.one_object(R.as_text("value"), schemas.CHECKED_TWEET))
    found = F.col("__found")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(found.isNull(), F.lit("malformed"))
        .when(R.notice_kind(found).isNotNull() & found["text"].isNull(), F.lit("notice"))
        .when(R.text_of(found["text"]).isNull(), F.lit("no_text"))
        .when(parse_created_at(R.text_of(found["created_at"])).isNull(), F.lit("bad_created_at"))
    )
    return parsed.withColumn("reason", reason).drop("__found")


def quarantine(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split messages into (quarantined with reason and text value, clean envelopes)."""
    tagged = with_quarantine_reason(envelopes)
    bad = tagged.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", R.as_text("value").alias("value"))
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    return bad, clean


def without_deleted(envelopes: DataFrame) -> DataFrame:
    """Messages but for every copy of a tweet that a deletion notice names, earlier or later.

    Ids compare as exact 64-bit integers; a message without an integer id always stays.
    """
    ids = with_computed(envelopes, __ids=R.decode_deletion(R.as_text("value")))
    deleted = ids.select(F.col("__ids.delete.status.id").alias("__deleted")).dropna().distinct()
    return ids.join(deleted, F.col("__ids.id") == F.col("__deleted"), "left_anti").select(*envelopes.columns)


def defect_summary(envelopes: DataFrame) -> DataFrame:
    """Messages per quarantine reason, 'ok' for clean ones; sums to all messages."""
    tagged = with_quarantine_reason(envelopes)
    return tagged.groupBy(F.coalesce("reason", F.lit("ok")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n_messages"))


def notice_counts(envelopes: DataFrame) -> DataFrame:
    """Deletion and rate-limit notices per kind and UTC day of the message timestamp."""
    kinds = with_computed(envelopes, ["timestamp"], __found=R.one_object(R.as_text("value"), schemas.NOTICE))
    return (kinds.select(R.notice_kind(F.col("__found")).alias("kind"), utc_date(F.col("timestamp")).alias("day"))
            .where(F.col("kind").isNotNull())
            .groupBy("kind", "day").agg(F.count(F.lit(1)).alias("n_messages")))


def ingest_delays(envelopes: DataFrame) -> DataFrame:
    """``created`` (tweet time), ``arrived`` (message time) and ``delay_seconds`` per message."""
    # The date parser names its input many times: the message must be parsed before.
    read = with_computed(envelopes.select("partition", "offset", F.col("timestamp").alias("arrived"), "value"),
                         ["partition", "offset", "arrived"], created_at=R.decode_raw(R.as_text("value"))["created_at"])
    return (with_computed(read, ["partition", "offset", "arrived"], created=parse_created_at(F.col("created_at")))
            .select("partition", "offset", "created", "arrived")
            .where(F.col("created").isNotNull())
            .withColumn("delay_seconds", seconds_between(F.col("arrived"), F.col("created"))))


def late_tweets(envelopes: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Messages that reached the topic more than ``threshold_seconds`` after posting."""
    return ingest_delays(envelopes).where(F.col("delay_seconds") > threshold_seconds)


def delay_quantiles(envelopes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of posting: message count and the 50th, 90th and 99th delay percentiles.

    ``percentile_approx`` keeps a mergeable sketch per day, so a busy day costs bounded
    memory; each result is an actual delay whose rank is within ``n / accuracy`` of exact.
    """
    q = F.percentile_approx("delay_seconds", [0.5, 0.9, 0.99], accuracy)
    return (ingest_delays(envelopes)
            .groupBy(utc_date(F.col("created")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"), q.alias("q"))
            .select("day", "n_messages",
                    F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99")))


def _first_arrival(group_cols, extra=()):
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return [first.alias("__first"), F.count(F.lit(1)).alias("n_copies"), *extra]


def dedupe_values(envelopes: DataFrame) -> DataFrame:
    """One row per distinct value (nulls are one group), the earliest copy and the copy count.

    Earliest means smallest message timestamp, then partition, then offset; ``min`` of that
    struct aggregates partially in every task, so a value sent millions of times is safe.
    """
    return (envelopes.groupBy("value").agg(*_first_arrival(["value"]))
            .select("__first.partition", "__first.offset", "value", "n_copies"))


def identities(envelopes: DataFrame) -> DataFrame:
    """Integer tweet ``id`` and ``user.id`` of values that are one JSON object."""
    parsed = with_computed(envelopes, ["partition", "offset", "timestamp"],
                           __ident=R.one_object(R.as_text("value"), schemas.TWEET_IDENTITY))
    return parsed.where("__ident is not null").select(
        "partition", "offset", "timestamp",
        F.col("__ident.id").alias("tweet_id"), F.col("__ident.user.id").alias("user_id"))


def dedupe_by_tweet_id(envelopes: DataFrame) -> DataFrame:
    """One row per tweet id: the earliest message carrying it and how many carry it."""
    return (identities(envelopes).where(F.col("tweet_id").isNotNull())
            .groupBy("tweet_id").agg(*_first_arrival(["tweet_id"]))
            .select("tweet_id", "__first.partition", "__first.offset", "n_copies"))


def author_activity(envelopes: DataFrame) -> DataFrame:
    """Messages and distinct tweet ids per author.

    Distinct ids are counted in two partial aggregations, (author, id) first, so a heavy
    poster's messages are combined in every task before its group is formed.
    """
    ids = identities(envelopes).where(F.col("user_id").isNotNull())
    per_tweet = ids.groupBy("user_id", "tweet_id").agg(F.count(F.lit(1)).alias("n"))
    return per_tweet.groupBy("user_id").agg(
        F.sum("n").alias("n_messages"), F.count("tweet_id").alias("n_tweets"))


def approx_daily_authors(envelopes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Messages with an author per UTC day and an HLL estimate of distinct authors.

    The HLL sketch is exact while a day has few authors and keeps ``2^lg_config_k``
    registers otherwise (relative standard error below 1% at the default).
    """
    ids = identities(envelopes).where(F.col("user_id").isNotNull())
    return (ids.groupBy(utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("n_authors")))
