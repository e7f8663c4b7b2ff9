"""A bitmap of fixed size that tells a scan which of its rows a later join can need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_BITS = 1 << 26


def bitmap_of(hashes: DataFrame, bits: int = BITMAP_BITS) -> DataFrame:
    """The 64-bit hashes in the only column of ``hashes`` as a bitmap of at most ``bits`` bits.

    ``bits / 32768`` rows of 4 KB at most, whatever the input: small enough to broadcast.
    """
    slot = F.pmod(F.col(hashes.columns[0]), F.lit(bits)) + 1
    return hashes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bitmap_row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap"))


def mark_known(rows: DataFrame, known: Column, bitmap: DataFrame, bits: int = BITMAP_BITS) -> DataFrame:
    """``rows`` with ``marked``: true where the hash ``known`` is in the bitmap, and for a few others by chance."""
    slot = F.pmod(known, F.lit(bits)) + 1
    joined = (rows.withColumn("bitmap_row", F.bitmap_bucket_number(slot)).withColumn("bitmap_bit", F.bitmap_bit_position(slot))
              .join(F.broadcast(bitmap), "bitmap_row", "left"))
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(F.col("bitmap_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10)
    bit = F.floor(byte.cast("long") / F.pow(F.lit(2), F.col("bitmap_bit") % 8)) % 2 == 1
    return joined.withColumn("marked", F.coalesce(bit, F.lit(False))).drop("bitmap_row", "bitmap_bit", "bitmap")


def without_ids(rows: DataFrame, dropped: DataFrame, id_column: str = "doc_id", bits: int = BITMAP_BITS) -> DataFrame:
    """``rows`` but for those whose id is in the only column of ``dropped``; rows without an id stay.

    The bitmap finds the dropped rows, and a few others by chance. Ids alone tell the two apart, so whole rows are
    shuffled only where chance marked them. The columns of ``rows`` may have any names.
    """
    gone = dropped.toDF("id")
    whole = rows.select(F.col(id_column).alias("id"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    marked = mark_known(whole, F.xxhash64("id"), bitmap_of(gone.select(F.xxhash64("id").alias("hash")), bits), bits).withColumn(
        "marked", F.col("marked") & F.col("id").isNotNull())
    found = marked.where("marked").drop("marked")
    chance = found.select("id").join(gone, "id", "left_anti").checkpoint()
    back = mark_known(found, F.xxhash64("id"), bitmap_of(chance.select(F.xxhash64("id").alias("hash")), bits), bits).where("marked")
    return marked.where("not marked").select("row.*").unionByName(back.join(chance, "id", "left_semi").select("row.*"))
