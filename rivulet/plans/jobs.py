"""The three stages as Spark jobs, and the batch jobs that maintain the store.

* Stage one publishes every line of a dump folder, unchanged and without a key, to the raw
  topic.
* Stage two streams the raw topic, enriches each tweet, keys it by whether it has a
  location and publishes keyed JSON to the processed topic.
* Stage three streams the processed topic, keeps geo-keyed messages (tested on the envelope
  key, before any decoding) and appends the decoded tweets to the store.

Each stage is one stateless streaming query: decode, enrich, route and encode are
projections, so no stage shuffles. Both dictionaries are loaded once, when the model is
fitted, before the query starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet import schemas
from rivulet.operators.quality import quarantine, without_deleted
from rivulet.operators.records import MESSAGE_ID, decode_records, encode_key_value, filter_by_key
from rivulet.operators.text_model import SentimentModel
from rivulet.operators.tweets import enrich_tweets, filter_geo, route_key
from rivulet.sinks.store import batch_appender, replace_all, replace_dates, with_event_date
from rivulet.sinks.topics import DEFAULT_TRIGGER, start_topic_writer, write_topic
from rivulet.sources.files import numbered_once_read, read_text_lines
from rivulet.sources.topics import read_offset_range, read_topic
from rivulet.streaming.sinks import in_small_batches
from rivulet.streaming.stateful import once_within

# -- stage one --------------------------------------------------------------------------

def lines_as_messages(lines: DataFrame) -> DataFrame:
    """Each text line as a raw message: null key, the line's bytes as value."""
    return lines.select(F.lit(None).cast("binary").alias("key"),
                        F.col("value").cast("binary").alias("value"))


def publish_lines(lines: DataFrame, location: str, **sink) -> None:
    """Write text lines to the raw topic, unchanged, with a null key (batch)."""
    write_topic(lines_as_messages(lines), location, **sink)


def start_publish_job(spark: SparkSession, dump_folder: str, location: str, checkpoint: str, *,
                      max_records_per_batch: int | None = None,
                      trigger: str | None = DEFAULT_TRIGGER, **sink) -> StreamingQuery:
    """Stream new dump files into the raw topic; the checkpoint skips files already sent.

    Every line is published unchanged with a null key. With ``max_records_per_batch`` no
    micro-batch sends more than that many, and the last, smaller one sends the remainder; files
    that land after the start are then sent at the next start.
    """
    lines = read_text_lines(spark, dump_folder, streaming=True)
    if max_records_per_batch:
        lines = in_small_batches(lines, max_records_per_batch, f"{checkpoint}/spool", ("path", "block"))
    return start_topic_writer(lines_as_messages(lines), location, checkpoint, trigger=trigger, **sink)


# -- stage two --------------------------------------------------------------------------

def processed_messages(envelopes: DataFrame, model: SentimentModel,
                       keep: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Enrich, route and encode raw messages: ``keep..., key, value`` per message."""
    return encode_key_value(route_key(enrich_tweets(envelopes, model, keep)), keep)


def start_enrich_job(spark: SparkSession, raw_location: str, processed_location: str,
                     checkpoint: str, model: SentimentModel, *, raw_topic: str = schemas.RAW_TOPIC,
                     processed_topic: str = schemas.PROCESSED_TOPIC,
                     bootstrap_servers: str | None = None, carry: Sequence[str] = MESSAGE_ID,
                     max_records_per_trigger: int | None = None,
                     trigger: str | None = DEFAULT_TRIGGER,
                     topic_partitions: int | None = None,
                     min_partitions: int | None = None) -> StreamingQuery:
    """Stage two as a running query on a processing-time trigger.

    ``carry`` columns (the source partition and offset) are written beside the messages of a
    file-backed topic; a Kafka topic gets key and value only, spread over ``topic_partitions``
    partitions when given (see :func:`rivulet.sinks.topics.kafka_message`). A restart may bring a
    larger dictionary, or another way to look it up, and readers still see every message.
    """
    raw = read_topic(spark, raw_location, topic=raw_topic, bootstrap_servers=bootstrap_servers,
                     streaming=True, max_records_per_trigger=max_records_per_trigger,
                     spool=f"{checkpoint}/spool", min_partitions=min_partitions)
    # Joined dictionaries regroup tokens per message, so they need the message's id.
    keep = tuple(carry) or MESSAGE_ID
    return start_topic_writer(raw, processed_location, checkpoint, trigger=trigger,
                              transform=lambda batch: processed_messages(batch, model, keep),
                              topic=processed_topic, bootstrap_servers=bootstrap_servers, extra=tuple(carry),
                              topic_partitions=topic_partitions)


def reprocess_range(spark: SparkSession, raw_location: str, ranges: dict[int, tuple[int, int]],
                    processed_location: str, model: SentimentModel, *, raw_topic: str = schemas.RAW_TOPIC,
                    processed_topic: str = schemas.PROCESSED_TOPIC, bootstrap_servers: str | None = None) -> None:
    """Enrich the messages in an offset range per partition again and publish them."""
    raw = read_offset_range(spark, raw_location, ranges, topic=raw_topic, bootstrap_servers=bootstrap_servers)
    write_topic(processed_messages(raw, model), processed_location, topic=processed_topic,
                bootstrap_servers=bootstrap_servers, extra=MESSAGE_ID)


def enrich_clean(envelopes: DataFrame, quarantine_path: str, processed_location: str, model: SentimentModel,
                 **sink) -> None:
    """Append unusable messages, with the reason, to a table; enrich and publish the others."""
    bad, clean = quarantine(envelopes)
    bad.write.mode("append").parquet(quarantine_path)
    write_topic(processed_messages(clean, model), processed_location, extra=MESSAGE_ID, **sink)


def enrich_dump_batch(lines: DataFrame, model: SentimentModel) -> DataFrame:
    """Processed records for numbered dump lines: ``path, line_no, key, value`` per line."""
    messages = lines.select(
        "path", "line_no", F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"))
    return processed_messages(messages, model, ("path", "line_no"))


def start_dump_enrich_job(spark: SparkSession, dump_folder: str, processed_location: str,
                          checkpoint: str, model: SentimentModel, *, trigger: str | None = DEFAULT_TRIGGER,
                          processed_topic: str = schemas.PROCESSED_TOPIC, **sink) -> StreamingQuery:
    """Enrich dump files landing in a folder straight into the processed topic, where stage three reads them.

    The file source reads each new file once and records it in the checkpoint, so files
    already processed are not read again after a restart. A file never spans micro-batches,
    so lines are numbered within each batch. A file-backed topic also tells each message's file and line.
    """
    lines = read_text_lines(spark, dump_folder, streaming=True)
    return start_topic_writer(lines, processed_location, checkpoint, trigger=trigger, topic=processed_topic,
                              prepare=numbered_once_read, transform=lambda batch: enrich_dump_batch(batch, model), extra=("path", "line_no"), **sink)


# -- stage three ------------------------------------------------------------------------

def store_rows(envelopes: DataFrame, keep: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Geo-keyed messages, decoded with the processed schema, with ``event_date``."""
    decoded = decode_records(filter_by_key(envelopes), schemas.PROCESSED_TWEET, keep)
    return with_event_date(decoded)


def start_store_job(spark: SparkSession, processed_location: str, store_path: str,
                    checkpoint: str, *, processed_topic: str = schemas.PROCESSED_TOPIC,
                    bootstrap_servers: str | None = None, keep: Sequence[str] = MESSAGE_ID,
                    max_records_per_trigger: int | None = None,
                    trigger: str | None = DEFAULT_TRIGGER, store_format: str | None = None,
                    store_options: dict | None = None, resent_within: str | None = None) -> StreamingQuery:
    """Stage three as a running query appending to the store, partitioned by UTC date.

    Every batch is added once, also when a restart from the checkpoint repeats it. ``keep`` names the source message.
    ``store_format`` and ``store_options`` send the rows to another streaming sink instead, such as a
    document-store connector: exactly the five tweet columns.
    ``resent_within`` (such as ``1 hour``) stores a message once if it is sent again, byte for byte, within
    that time of the first: stage two delivers at least once on Kafka. Without it repeats are kept.
    """
    src = read_topic(spark, processed_location, topic=processed_topic,
                     bootstrap_servers=bootstrap_servers, streaming=True,
                     max_records_per_trigger=max_records_per_trigger, spool=f"{checkpoint}/spool")
    if resent_within:
        src = once_within(src, resent_within)
    rows = store_rows(src, keep)
    if store_format:
        writer = rows.select(*schemas.PROCESSED_COLUMNS).writeStream.format(store_format).options(**store_options or {})
    else:
        writer = rows.writeStream.foreachBatch(batch_appender(store_path, keep))
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=trigger) if trigger else writer).start()


def backfill_store(spark: SparkSession, processed_location: str, store_path: str, *,
                   processed_topic: str = schemas.PROCESSED_TOPIC,
                   bootstrap_servers: str | None = None) -> None:
    """Rebuild the store from the whole processed topic in one batch run; dates without messages there stay."""
    src = read_topic(spark, processed_location, topic=processed_topic,
                     bootstrap_servers=bootstrap_servers)
    replace_dates(store_rows(src), store_path)


def store_without_deleted(spark: SparkSession, raw: DataFrame, store_path: str, model: SentimentModel) -> None:
    """Rebuild the store from raw messages without the tweets that deletion notices name."""
    tweets = enrich_tweets(without_deleted(raw), model, MESSAGE_ID)
    replace_all(filter_geo(tweets), store_path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Let a running query process everything available, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
