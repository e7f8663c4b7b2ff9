"""Lookups on stored tweets: by time, text, exact location, hashtag, box and radius.

Each lookup is a filter the optimizer pushes into the store scan. A time lookup also adds
the ``event_date`` partition predicate, so only the dates in range are read.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.functions import geo as G
from rivulet.functions.text import lower_all, tokenize_text
from rivulet.functions.timeutil import utc_date
from rivulet.sinks.store import PARTITION_COLUMN, PLACE_COLUMN


def _instant(value):
    if isinstance(value, datetime):
        return F.lit(value)
    return F.to_timestamp(F.lit(value))


def time_range(docs: DataFrame, start, end) -> DataFrame:
    """Documents with ``start <= timestamp < end``, oldest first."""
    lo, hi = _instant(start), _instant(end)
    cond = (F.col("timestamp") >= lo) & (F.col("timestamp") < hi)
    if PARTITION_COLUMN in docs.columns:
        cond = cond & (F.col(PARTITION_COLUMN) >= utc_date(lo)) & (F.col(PARTITION_COLUMN) <= utc_date(hi))
    return docs.where(cond).orderBy("timestamp")


def hashtag(docs: DataFrame, tag: str) -> DataFrame:
    """Documents whose hashtags hold ``tag`` exactly; each document once."""
    return docs.where(F.coalesce(F.array_contains("hashtags", tag), F.lit(False)))


def time_hashtag(docs: DataFrame, start, end, tag: str) -> DataFrame:
    """Documents holding ``tag`` posted in ``[start, end)``, oldest first."""
    return time_range(hashtag(docs, tag), start, end)


def within_places(docs: DataFrame, lat_min: float, lon_min: float, lat_max: float, lon_max: float) -> DataFrame:
    """``docs`` of a store read with its places, but for files and row groups without any place of the box.

    Of rows that aren't in the box some stay. Without places in ``docs``, or with corners off the map, all do.
    """
    if PLACE_COLUMN not in docs.columns or not (-90 <= lat_min <= lat_max <= 90 and -180 <= lon_min <= lon_max <= 180):
        return docs
    low, high = docs.sparkSession.range(1).select(
        *(G.place_number(F.lit(float(la)), F.lit(float(lo))) for la, lo in ((lat_min, lon_min), (lat_max, lon_max)))).first()
    return docs.where(F.col(PLACE_COLUMN).between(low, high))


def exact_geo(docs: DataFrame, geo_type: str, coordinates: Sequence[float]) -> DataFrame:
    """Documents whose whole ``geo`` value equals the given one: equality, not distance."""
    point = F.struct(F.lit(geo_type).alias("type"),
                     F.array(*[F.lit(float(c)) for c in coordinates]).alias("coordinates"))
    found = docs.where(F.col("geo") == point)
    return within_places(found, *coordinates, *coordinates) if len(coordinates) == 2 else found


def with_lat_lon(docs: DataFrame) -> DataFrame:
    """Documents with usable coordinates, plus ``lat`` and ``lon``."""
    return docs.where(G.usable(F.col("geo"))).withColumn(
        "lat", G.lat(F.col("geo"))).withColumn("lon", G.lon(F.col("geo")))


def geo_box(docs: DataFrame, lat_min, lat_max, lon_min, lon_max) -> DataFrame:
    """Documents with usable coordinates inside the box, bounds inclusive, with lat and lon."""
    return with_lat_lon(within_places(docs, lat_min, lon_min, lat_max, lon_max)).where(
        F.col("lat").between(lat_min, lat_max) & F.col("lon").between(lon_min, lon_max))


def geo_radius(docs: DataFrame, centre_lat: float, centre_lon: float, radius_km: float) -> DataFrame:
    """Documents with usable coordinates within ``radius_km`` of the centre, with the distance.

    A bounding box around the circle is tested first, so most rows are dropped by cheap
    comparisons before the great-circle distance is computed.
    """
    dlat = math.degrees(radius_km / G.EARTH_RADIUS_KM) * 1.01
    # A circle that reaches a pole holds every longitude.
    reach = abs(centre_lat) + dlat
    dlon = 180.0 if reach >= 90.0 else min(180.0, 1.01 * math.degrees(math.asin(
        min(1.0, math.sin(math.radians(dlat)) / math.cos(math.radians(centre_lat))))))
    box = F.col("lat").between(centre_lat - dlat, centre_lat + dlat)
    if dlon < 180.0 and -180.0 <= centre_lon - dlon and centre_lon + dlon <= 180.0:
        box = box & F.col("lon").between(centre_lon - dlon, centre_lon + dlon)
    # Rounded to a micrometre: trigonometry may differ in the last bit between engines.
    near = with_lat_lon(docs).where(box).withColumn(
        "distance_km", F.round(G.distance_km(F.col("lat"), F.col("lon"), centre_lat, centre_lon), 9))
    return near.where(F.col("distance_km") <= radius_km).drop("lat", "lon")


def words_meaning(terms: Sequence[str], forms: DataFrame) -> list[str]:
    """Every lower-cased word whose lemma is that of a word in ``terms``, by ``(form, lemma)`` rows.

    A word that is not listed as a form is its own lemma.
    """
    given = forms.sparkSession.createDataFrame([(t,) for t in terms], "term string")
    words = {w for r in given.select(lower_all(tokenize_text(F.col("term")))).collect() for w in r[0] or []}
    known = dict(forms.select("form", "lemma").where(F.col("form").isin(*words)).collect())
    lemmas = {known.get(w, w) for w in words}
    related = dict(forms.select("form", "lemma").where(
        F.col("lemma").isin(*lemmas) | F.col("form").isin(*lemmas)).collect())
    return sorted({w for w, lemma in related.items() if lemma in lemmas} | (lemmas - related.keys()))


def text_terms(docs: DataFrame, terms: Sequence[str], forms: DataFrame) -> DataFrame:
    """Documents whose text holds any lemma of the search terms, case ignored, unranked.

    The few search terms are turned into all words that share their lemmas, so that documents
    need no lemma lookup: their tokens are compared with those words.
    """
    words = F.array(*map(F.lit, words_meaning(terms, forms))).cast("array<string>")
    return docs.where(F.arrays_overlap(lower_all(tokenize_text(F.col("text"))), words))
