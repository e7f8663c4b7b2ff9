"""The tweet store: typed tweet rows as parquet, partitioned by the UTC date of ``timestamp``.

Nested values stay nested: ``geo`` is a struct and ``hashtags`` an array, with null and
empty kept distinct. Rows without a timestamp have a null ``event_date``.

A store is one folder, written with Spark's own partitioned writes and readable by anything that
reads parquet. Within a date, rows are sorted by where they are: a place's number mixes the bits of its latitude and
longitude, so tweets from near places stand together, and a search for a place skips files and row groups
without it. Appending adds files; replacing dates puts new files in the place of the old ones of these
dates and leaves all others. A reader or an append that meets a date while it is replaced may
fail or be lost, so stop stage three while a job rewrites dates that still receive tweets.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.geo import lat, lon, place_number
from rivulet.functions.timeutil import utc_date

PARTITION_COLUMN = "event_date"
PLACE_COLUMN = "place"

#: Folder name that stands for a null date.
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def with_event_date(df: DataFrame, timestamp: str = "timestamp") -> DataFrame:
    """Add ``event_date``, the UTC date of ``timestamp`` whatever the session time zone."""
    return df.withColumn(PARTITION_COLUMN, utc_date(F.col(timestamp)))


def read_or_empty(spark: SparkSession, path: str, schema, **options) -> DataFrame:
    """Parquet files under ``path``, or no rows when nothing was written there yet."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_store(spark: SparkSession, path: str, row_schema: T.StructType, with_place: bool = False) -> DataFrame:
    """Read the store with a fixed schema; a filter on ``event_date`` skips other dates.

    ``with_place`` adds the number of each row's place, by which lookups of places skip files.
    """
    place = [T.StructField(PLACE_COLUMN, T.LongType())] * with_place
    return read_or_empty(spark, path, T.StructType([*row_schema.fields, *place, T.StructField(PARTITION_COLUMN, T.DateType())]))


def on_dates(dates: Iterable[dt.date | None]) -> Column:
    """Whether a row is of one of these dates; None stands for rows without one."""
    dates = set(dates)
    known = F.col(PARTITION_COLUMN).isin([F.lit(d) for d in dates if d is not None])
    return F.coalesce(known, F.lit(None in dates))


def dates_of(rows: DataFrame) -> set[dt.date | None]:
    """The dates of the rows: as many as there are days, whatever the number of rows."""
    return {r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()}


def _writer(df: DataFrame, mode: str, overwrite: str = "dynamic"):
    # Rows are gathered by date, and a busy date is split over several tasks: few files of a good size.
    df = df if PARTITION_COLUMN in df.columns else with_event_date(df)
    df = df.withColumn(PLACE_COLUMN, place_number(lat(F.col("geo")), lon(F.col("geo"))))
    return (df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(PARTITION_COLUMN, PLACE_COLUMN).write.mode(mode).option("partitionOverwriteMode", overwrite)
            .partitionBy(PARTITION_COLUMN))


def write_store(df: DataFrame, path: str) -> None:
    """Add rows to the store."""
    _writer(df, "append").parquet(path)


def replace_dates(df: DataFrame, path: str) -> None:
    """Put the rows in the place of all that the store holds of their dates. They may come from the store."""
    _writer(df, "overwrite").parquet(path)


def replace_all(df: DataFrame, path: str) -> None:
    """Put the rows in the place of everything in the store. They must not come from the store."""
    _writer(df, "overwrite", "static").parquet(path)


def clear_date(spark: SparkSession, path: str, row_schema: T.StructType, date: dt.date | None) -> None:
    """Leave no row of this date: replacing dates only touches those that have new rows."""
    spark.createDataFrame([], row_schema).write.mode("overwrite").parquet(f"{path}/{PARTITION_COLUMN}={date or NO_DATE}")


def not_stored(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """The rows whose ``keys`` no stored row of the same dates has, with their dates."""
    rows = rows if PARTITION_COLUMN in rows.columns else with_event_date(rows)
    fields = T.StructType([rows.schema[k] for k in keys])
    stored = read_store(rows.sparkSession, path, fields).where(on_dates(dates_of(rows)))
    return rows.join(stored.select(*keys), list(keys), "left_anti").select(*rows.columns)


def batch_appender(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch once.

    Only the first batch after a start can be one that an earlier run wrote, wholly or in part, before it could
    note that in the checkpoint. What is stored of it, by the ``keys`` of the source message, is left out.
    """
    started = False

    def append(batch: DataFrame, batch_id: int) -> None:
        nonlocal started
        write_store(batch if started else not_stored(batch, path, keys), path)
        started = True

    return append
