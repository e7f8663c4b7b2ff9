"""Sinks for stream results that must stay exact across restarts.

``foreachBatch`` hands each micro-batch over as a batch DataFrame with its id. Writing it
to a folder named after the batch id, in overwrite mode, makes a replayed batch replace
its own earlier output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"

#: Rows that are cut into small files at a time, spread over the topic's partitions.
TURN_RECORDS = 1_000_000


def _writer(path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        if transform is not None:
            batch = transform(batch)
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
    return write


def start_batch_log(df: DataFrame, path: str, checkpoint: str, *, output_mode: str = "append",
                    trigger: dict | None = None, transform=None) -> StreamingQuery:
    """Write every micro-batch's rows, tagged with the batch id, idempotently per batch.

    ``transform`` runs on each micro-batch as a batch DataFrame before it is written.
    """
    writer = (df.writeStream.foreachBatch(_writer(path, transform)).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    return writer.start()


def in_small_batches(stream: DataFrame, max_records: int, spool: str, order: tuple[str, str], turn_records: int = TURN_RECORDS) -> DataFrame:
    """``stream`` again, in micro-batches of at most ``max_records`` rows whatever its files' sizes.

    All that is there now is first cut into files of that many rows under ``spool``, which are then
    read one per micro-batch; input that comes later is cut at the next start. Rows that agree in
    the first column of ``order`` are delivered in the order of the second.

    A file stream delivers older files first, so the files of later rows must be written later. The rows are
    range-partitioned by their place into turns of about ``turn_records``, and the turns are cut one after the
    other: no task has more rows than that, however many share the first column.
    """
    lane, place = order

    def cut(batch: DataFrame, batch_id: int) -> None:
        spark, turns, rows = batch.sparkSession, f"{spool}/turns/{BATCH_COLUMN}={batch_id}", f"{spool}/rows/{BATCH_COLUMN}={batch_id}"
        n_turns = -(-batch.count() // turn_records)
        if n_turns > 1:
            (batch.repartitionByRange(n_turns, place).withColumn("turn", F.spark_partition_id()).write.mode("overwrite")
             .partitionBy("turn").parquet(turns))
        for turn in range(n_turns):
            part = spark.read.parquet(turns).where(F.col("turn") == turn).drop("turn") if n_turns > 1 else batch
            (part.withColumn("lane", F.xxhash64(lane)).repartition("lane").sortWithinPartitions("lane", place).write.mode("overwrite")
             .partitionBy("lane").option("maxRecordsPerFile", max_records).parquet(f"{rows}/turn={turn}"))

    (stream.writeStream.foreachBatch(cut).option("checkpointLocation", f"{spool}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    return (stream.sparkSession.readStream.schema(stream.schema).option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", 1).parquet(f"{spool}/rows"))


def read_batch_log(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by :func:`start_batch_log`, with their ``batch_id`` as BIGINT."""
    return spark.read.parquet(path).withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("long"))


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row of every key in an update-mode batch log: the current result table.

    ``max_by`` aggregates partially in every task, so a key updated in many batches never
    gathers its history in one place.
    """
    keys = list(keys)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__v")
    return log.groupBy(*keys).agg(latest).select(*keys, "__v.*")
