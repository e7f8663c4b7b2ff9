"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Two texts are equal when they are identical without white space. A first scan reduces each text to
its length and the hash of its first characters; only rows that share both with another row
are hashed in full, in a second scan. Which rows those are is told to that scan by a bitmap of
fixed size, so no text is shuffled: a row wrongly marked costs one needless hash and no more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.bitmap import bitmap_of, mark_known

PREFIX_CHARS = 64


def without_space(text: Column) -> Column:
    r"""``text`` without the characters ``[\x20\x09-\x0D]``; null counts as empty."""
    return reduce(lambda t, c: F.replace(t, F.lit(c)), " \n\t\r\v\f", F.coalesce(text, F.lit("")))


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, keep_id, group_size, kept`` for every row, then the columns of ``docs`` named in ``carry``.

    Of equal texts the row with the most characters (white space included) stays, then the
    smallest ``doc_id``. Null texts are empty, and all empty texts are equal. Ids are expected
    to be unique: rows that repeat an id and a text count as copies, and each of them is
    returned as kept if its id is; a null id stays only if its group has no other. Other
    columns are ignored.
    """
    text = F.col(text_column)
    bare = without_space(text)
    scanned = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.char_length(text), F.lit(0)).alias("chars"),
        F.octet_length(bare).alias("size"), bare.alias("bare"), *(F.col(c).alias(f"carried_{c}") for c in carry))
    likeness = F.xxhash64("size", F.substring("bare", 1, PREFIX_CHARS))
    shared = scanned.select(likeness.alias("likeness")).groupBy("likeness").count().where("count > 1")
    marked = mark_known(scanned.withColumn("likeness", likeness), F.col("likeness"), bitmap_of(shared.select("likeness")))
    # Rows that no other row resembles need no full hash; their id sets them apart.
    digest = F.when(F.col("marked"), F.sha2("bare", 256)).otherwise(F.concat(F.lit("only "), "doc_id"))
    hashed = marked.select("doc_id", "chars", "marked", digest.alias("digest"), *(f"carried_{c}" for c in carry))
    groups = hashed.where("marked").groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct("chars", (-F.col("doc_id")).alias("minus_id"))).alias("first"))
    # A new key, so that the join shuffles the groups again and may split the rows of a hot one.
    copied = groups.where("group_size > 1").select(
        F.concat("digest", F.lit("")).alias("digest"), "group_size", (-F.col("first.minus_id")).alias("keep_id"))
    found = hashed.join(copied, "digest", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), *(F.col(f"carried_{c}").alias(c) for c in carry))
