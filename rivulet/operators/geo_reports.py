"""Location reports over stored tweets."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import geo as G
from rivulet.functions.timeutil import utc_date
from rivulet.operators.graph import connected_components
from rivulet.operators.lookups import with_lat_lon


def coordinate_problems(docs: DataFrame) -> DataFrame:
    """``_id, problem`` for every document whose present ``geo`` is unusable."""
    return docs.select("_id", G.problem(F.col("geo")).alias("problem")).where(
        F.col("problem").isNotNull())


def grid_counts(docs: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Documents and mean non-null sentiment per grid cell of ``1 / cells_per_degree`` degrees."""
    cells = with_lat_lon(docs).select(
        F.floor(F.col("lat") * cells_per_degree).cast("long").alias("cell_lat"),
        F.floor(F.col("lon") * cells_per_degree).cast("long").alias("cell_lon"),
        "sentimentScore")
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("n_tweets"), F.avg("sentimentScore").alias("mean_sentiment"))


def incidents(docs: DataFrame, min_tweets: int = 3, cells_per_degree: int = 100) -> DataFrame:
    """Places and times where tweets pile up, one row per connected group of busy cell-hours.

    A grid cell is busy in a UTC hour when it holds ``min_tweets`` documents. Busy cell-hours are
    linked when latitude, longitude and hour each differ by at most one. Each of them looks for its
    13 later neighbours by key, so no pair of distant cells ever meets. An incident is named by its
    first hour and, in that hour, its smallest cell.
    """
    spot = ["hour", "cell_lat", "cell_lon"]
    busy = (with_lat_lon(docs).where(F.col("timestamp").isNotNull()).groupBy(
        F.floor(F.unix_seconds("timestamp") / 3600).alias("hour"),
        F.floor(F.col("lat") * cells_per_degree).cast("long").alias("cell_lat"),
        F.floor(F.col("lon") * cells_per_degree).cast("long").alias("cell_lon"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("sentimentScore").alias("total"), F.count("sentimentScore").alias("scored"))
        .where(F.col("n") >= min_tweets).select(F.struct(*spot).alias("node"), "n", "total", "scored").checkpoint())
    later = [step for step in product((-1, 0, 1), repeat=3) if step >= (0, 0, 0)]
    near = F.array(*[F.struct(*[(F.col(f"node.{c}") + F.lit(d)).alias(c) for c, d in zip(spot, step)]) for step in later])
    links = busy.select("node", F.explode(near).alias("other")).join(busy.select(F.col("node").alias("other")), "other")
    groups = connected_components(links.select("node", "other"))
    return (busy.join(groups, "node").groupBy("component").agg(
        F.max("node.hour").alias("last"), F.count_distinct("node.cell_lat", "node.cell_lon").alias("n_cells"),
        F.sum("n").alias("n_tweets"), (F.sum("total") / F.nullif(F.sum("scored"), F.lit(0))).alias("mean_sentiment"))
        .select(F.timestamp_seconds(F.col("component.hour") * 3600).alias("start_hour"), "component.cell_lat",
                "component.cell_lon", F.timestamp_seconds(F.col("last") * 3600).alias("end_hour"),
                "n_cells", "n_tweets", "mean_sentiment"))


def top_points(docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` exact (lat, lon) pairs with most documents, ties by lat then lon."""
    counts = with_lat_lon(docs).groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n_tweets"))
    order = [F.col("n_tweets").desc(), F.col("lat").asc(), F.col("lon").asc()]
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "lat", "lon", "n_tweets")


def daily_hotspots(docs: DataFrame, k: int = 5, cells_per_degree: int = 100) -> DataFrame:
    """The ``k`` grid cells with most documents on each UTC day, ties by cell."""
    cells = with_lat_lon(docs).where(F.col("timestamp").isNotNull()).select(
        utc_date(F.col("timestamp")).alias("day"),
        F.floor(F.col("lat") * cells_per_degree).cast("long").alias("cell_lat"),
        F.floor(F.col("lon") * cells_per_degree).cast("long").alias("cell_lon"))
    counts = cells.groupBy("day", "cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("n_tweets"))
    w = Window.partitionBy("day").orderBy(F.col("n_tweets").desc(), "cell_lat", "cell_lon")
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("day", "rank", "cell_lat", "cell_lon", "n_tweets"))
