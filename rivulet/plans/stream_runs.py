"""Runs of the streaming stages and sinks over the topic and store tables.

Each run starts its job against the given tables, lets it process everything available on
its processing-time trigger, stops it, and returns a batch read of what the sink holds.
Checkpoints and outputs go to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.operators.quality import notice_counts
from rivulet.operators.records import MESSAGE_ID, envelope_cast
from rivulet.operators.tweets import enrich_tweets, route_key
from rivulet.plans import jobs
from rivulet.plans.tables import Tables
from rivulet.plans.workspace import new_folder
from rivulet.sinks.store import read_store, write_store
from rivulet.sinks.topics import write_topic
from rivulet.sources.topics import offset_ranges_to_midpoint, read_topic
from rivulet.streaming import stateful
from rivulet.streaming.sinks import latest_per_key, read_batch_log, start_batch_log

ID = list(MESSAGE_ID)
STORE_ROW = schemas.SOURCED_TWEET


def read_processed_sink(spark: SparkSession, location: str, ids: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Messages a file-backed processed topic holds, with what was carried of their source."""
    return spark.read.option("recursiveFileLookup", "true").parquet(location).select(
        *[F.col(f"source_{c}").alias(c) for c in ids], F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


def enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage two over the raw topic: the processed topic once all input is processed."""
    t = Tables(spark, folder)
    out, ckpt = new_folder(spark, "processed-topic"), new_folder(spark, "enrich-checkpoint")
    jobs.run_until_caught_up(jobs.start_enrich_job(spark, t.path("raw_records"), out, ckpt, t.model()))
    return read_processed_sink(spark, out)


def store_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage three over the processed topic: the store once all input is processed."""
    t = Tables(spark, folder)
    store, ckpt = new_folder(spark, "store"), new_folder(spark, "store-checkpoint")
    jobs.run_until_caught_up(jobs.start_store_job(spark, t.path("processed_records"), store, ckpt))
    return read_store(spark, store, STORE_ROW)


def backfill_store_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The store rebuilt in one batch run from the whole processed topic."""
    store = new_folder(spark, "store")
    jobs.backfill_store(spark, Tables(spark, folder).path("processed_records"), store)
    return read_store(spark, store, STORE_ROW)


def purge_deleted_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """The store rebuilt from the raw topic without the tweets that deletion notices name."""
    t, store = Tables(spark, folder), new_folder(spark, "store")
    jobs.store_without_deleted(spark, t.raw_records, store, t.model())
    return read_store(spark, store, STORE_ROW).drop("event_date")


def quarantine_raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages that are not usable tweets, as the table they are set aside in holds them."""
    t, aside = Tables(spark, folder), new_folder(spark, "quarantine")
    jobs.enrich_clean(t.raw_records, aside, new_folder(spark, "processed-topic"), t.model())
    return spark.read.parquet(aside)


def reprocess_offset_range(spark: SparkSession, folder: str) -> DataFrame:
    """The processed topic after the first half of each raw partition's offsets was enriched again.

    The range per partition runs from its smallest offset up to, not including, the
    integer mean of its smallest and largest offsets.
    """
    t, out = Tables(spark, folder), new_folder(spark, "processed-topic")
    bounds = offset_ranges_to_midpoint(t.raw_records.select("partition", "offset")).collect()
    ranges = {r["partition"]: (r["start"], r["end"]) for r in bounds}
    jobs.reprocess_range(spark, t.path("raw_records"), ranges, out, t.model())
    return read_processed_sink(spark, out)


def document_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tweets appended to a store partitioned by UTC date, read back."""
    store = new_folder(spark, "store")
    write_store(Tables(spark, folder).stored_tweets, store)
    return read_store(spark, store, schemas.STORED_TWEET)


def raw_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Dump lines written to a raw topic as keyless messages, read back."""
    topic = new_folder(spark, "raw-topic")
    jobs.publish_lines(Tables(spark, folder).tweet_lines, topic, topic=schemas.RAW_TOPIC)
    return read_topic(spark, topic).select("key", "value")


def topic_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Processed messages with a value, written to a target topic as text, read back."""
    msgs = envelope_cast(Tables(spark, folder).processed_records).where(F.col("value").isNotNull())
    topic = new_folder(spark, "processed-topic")
    write_topic(msgs, topic, topic=schemas.PROCESSED_TOPIC)
    return read_topic(spark, topic).select("key", "value")


def _raw_stream(spark, folder):
    return read_topic(spark, Tables(spark, folder).path("raw_records"), streaming=True)


def _processed_stream(spark, folder):
    return read_topic(spark, Tables(spark, folder).path("processed_records"), streaming=True)


def _run_log(spark, df, output_mode, keys=None) -> DataFrame:
    log, ckpt = new_folder(spark, "batch-log"), new_folder(spark, "batch-log-checkpoint")
    jobs.run_until_caught_up(start_batch_log(df, log, ckpt, output_mode=output_mode))
    rows = read_batch_log(spark, log)
    return latest_per_key(rows, keys) if keys else rows.drop("batch_id")


def stream_dedupe_raw_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw value once, deduplicated in streaming state."""
    return _run_log(spark, stateful.dedupe_values(_raw_stream(spark, folder)), "append")


def stream_notice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of deletion and rate-limit notices per kind and UTC day on the raw stream."""
    return _run_log(spark, notice_counts(_raw_stream(spark, folder)), "update", ["kind", "day"])


def stream_incident_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells and hours from which enough different geo tweets came, each alerted once while the topic streams."""
    return _run_log(spark, stateful.incident_alerts(_processed_stream(spark, folder)), "append")


def stream_hashtag_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-hashtag totals of stored geo tweets, as the store stream leaves them."""
    rows = jobs.store_rows(_processed_stream(spark, folder))
    return _run_log(spark, stateful.hashtag_totals(rows), "update", ["hashtag"])


def stream_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of enriched tweets per route key and hour."""
    t = Tables(spark, folder)
    routed = route_key(enrich_tweets(_raw_stream(spark, folder), t.model(), ID))
    return _run_log(spark, stateful.route_counts(routed), "update", ["key", "hour"])


def windowed_hashtag_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag counts per ten-minute window of stored geo tweets, closed by watermark."""
    rows = jobs.store_rows(_processed_stream(spark, folder))
    return _run_log(spark, stateful.windowed_hashtag_counts(rows), "append")
