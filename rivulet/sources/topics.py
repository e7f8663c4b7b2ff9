"""Topic sources: a Kafka topic, or a folder of envelope-schema parquet files standing in for one.

Both deliver the seven envelope columns ``key, value, topic, partition, offset, timestamp,
timestampType`` from the earliest offset, as a table or as a stream.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.streaming.sinks import in_small_batches


def as_glob(path: str) -> str:
    """A pattern that only ``path`` matches: file streams take a single file by pattern only."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_topic(
    spark: SparkSession,
    location: str,
    *,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    streaming: bool = False,
    max_records_per_trigger: int | None = None,
    spool: str | None = None,
    min_partitions: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to a topic from its earliest offset.

    With ``bootstrap_servers`` this is Spark's Kafka source subscribed to ``topic``; the
    records per micro-batch are bounded by ``maxOffsetsPerTrigger``. Without it,
    ``location`` is a folder (or one file) of parquet envelope rows. A bound on the records of
    its micro-batches needs a ``spool`` folder, see
    :func:`rivulet.streaming.sinks.in_small_batches`.
    ``min_partitions`` lets the Kafka source split large topic partitions into more tasks,
    so per-message work uses the whole cluster without a shuffle.
    """
    options = dict(options or {})
    if bootstrap_servers:
        reader = spark.readStream if streaming else spark.read
        reader = (reader.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic or location)
                  .option("startingOffsets", "earliest"))
        if streaming and max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_records_per_trigger))
        if min_partitions:
            reader = reader.option("minPartitions", int(min_partitions))
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    reader = (spark.readStream if streaming else spark.read).schema(schemas.ENVELOPE)
    reader = reader.option("recursiveFileLookup", "true").options(**options)
    messages = reader.parquet(as_glob(location) if streaming else location).select(*schemas.ENVELOPE.fieldNames())
    if streaming and max_records_per_trigger:
        if not spool:
            raise ValueError("a file-backed topic needs a spool folder to bound the records of a micro-batch")
        return in_small_batches(messages, max_records_per_trigger, spool, ("partition", "offset"))
    return messages


def read_offset_range(
    spark: SparkSession,
    location: str,
    ranges: dict[int, tuple[int, int]],
    *,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Batch read of ``start <= offset < end`` for each listed partition, nothing else.

    On Kafka the range becomes ``startingOffsets``/``endingOffsets``, so only those
    offsets are fetched; on parquet it is a filter pushed into the scan.
    """
    if bootstrap_servers:
        name = topic or location
        start = {name: {str(p): int(s) for p, (s, _) in ranges.items()}}
        end = {name: {str(p): int(e) for p, (_, e) in ranges.items()}}
        return (spark.read.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("subscribe", name)
                .option("startingOffsets", json.dumps(start))
                .option("endingOffsets", json.dumps(end))
                .load())
    cond = F.lit(False)
    for p, (s, e) in ranges.items():
        cond = cond | ((F.col("partition") == p) & (F.col("offset") >= s) & (F.col("offset") < e))
    return read_topic(spark, location).where(cond)


def offset_ranges_to_midpoint(envelopes: DataFrame) -> DataFrame:
    """Per partition: smallest offset and the integer mean of smallest and largest, rounded down."""
    lo, hi = F.min("offset"), F.max("offset")
    # Integer arithmetic: exact for any offset, and min + max cannot overflow.
    return envelopes.groupBy("partition").agg(
        lo.alias("start"), (lo + F.shiftright(hi - lo, 1)).alias("end"))
