"""Near duplicates by SimHash: fingerprints that differ in few bits, found by the blocks that they share.

A fingerprint is cut into blocks. If two differ in at most ``d`` bits, at most ``d`` of their blocks differ
and all others are equal, wherever the bits lie. So fingerprints are joined on every choice of blocks that
may stay equal, and what meets there is compared bit by bit.

Every fingerprint is compared once, whatever number of texts has it. Where many different ones share
the same blocks, comparing each with each would grow with their square. Those are joined on the values
within half the distance instead: two fingerprints are close exactly if they have such a value in common.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rivulet.operators.graph import connected_components

SHINGLE_WORDS = 3
SEED = 42
BITS = 64
DISTANCE = 2
SPARE_BLOCKS = 2  # blocks that stay equal, whatever differs
CROWD = 256  # fingerprints with the same blocks that are still compared with each other
PIECE_BYTES = 1 << 20

SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Hashes of all runs of ``size`` words, a piece of the text at a time; of all its words if there are fewer."""
    at, kept, hashed = 0, [], False
    while at < len(text):
        cut = SPACE.search(text, at + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        words = kept + text[at:end].split()
        n = len(words) - size + 1
        if n > 0:
            runs = map(b" ".join, zip(*(words[k: k + n] for k in range(size)), strict=True))
            yield np.fromiter(map(xxh64_intdigest, runs, repeat(SEED)), np.uint64, n)
            hashed, words = True, words[n:]
        at, kept = end, words
    if kept and not hashed:
        yield np.array([xxh64_intdigest(b" ".join(kept), SEED)], np.uint64)


def fingerprint(text: bytes) -> int:
    """A bit is 1 if it is set in more than half of the hashes; 0 for a text without words."""
    counts, n = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes(text.lower()):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, fingerprint``, a 64-bit integer, for every row."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"") for text in batch[1]]
            yield pa.record_batch([batch[0], pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("binary")).mapInArrow(
        read, "doc_id long, fingerprint long")


def equal_blocks(value: Column, distance: int = DISTANCE) -> Column:
    """One key for each choice of blocks that may be equal: which they are, and their bits."""
    n = distance + SPARE_BLOCKS
    edges = [BITS * i // n for i in range(n + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in kept) for kept in combinations(range(n), SPARE_BLOCKS)]
    signed = [int.from_bytes(mask.to_bytes(8, "big"), "big", signed=True) for mask in masks]
    return F.array(*(F.struct(F.lit(i).alias("choice"), value.bitwiseAND(F.lit(mask)).alias("bits")) for i, mask in enumerate(signed)))


def values_near(value: Column, distance: int) -> Column:
    """All values that differ from this one in at most ``distance`` bits."""
    flips = [reduce(lambda mask, bit: mask ^ 1 << bit, bits, 0) for n in range(distance + 1) for bits in combinations(range(BITS), n)]
    signed = [int.from_bytes(mask.to_bytes(8, "big"), "big", signed=True) for mask in flips]
    return F.transform(F.array(*map(F.lit, signed)), lambda mask: value.bitwiseXOR(mask))


def close_fingerprints(prints: DataFrame, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """``one, other``: links between the distinct values of ``fingerprint``, enough to connect all close ones."""
    keyed = prints.select("fingerprint", F.explode(equal_blocks(F.col("fingerprint"), distance)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = keyed.join(sizes, "key").checkpoint()
    few = met.where(F.col("n") <= crowd)
    near = F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= distance
    compared = (few.select("key", F.col("fingerprint").alias("one")).join(few.select("key", F.col("fingerprint").alias("other")), "key")
                .where((F.col("one") < F.col("other")) & near).select("one", "other"))
    # Two values within half the distance of a third are close, and of close ones there is such a third
    # if the distance is even; an odd one is rounded up here and checked after.
    crowded = met.where(F.col("n") > crowd).select("fingerprint").distinct()
    around = crowded.select(F.col("fingerprint").alias("other"), F.explode(values_near(F.col("fingerprint"), (distance + 1) // 2)).alias("value"))
    together = around.groupBy("value").agg(F.collect_list("other").alias("held")).where(F.size("held") > 1)
    if distance % 2:
        pairs = together.select(F.explode("held").alias("one"), "held").select("one", F.explode("held").alias("other")).where(
            (F.col("one") < F.col("other")) & near)
    else:
        pairs = together.select(F.array_min("held").alias("one"), F.explode("held").alias("other")).where("one != other")
    return compared.unionByName(pairs).distinct()


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", distance: int = DISTANCE,
                      crowd: int = CROWD) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row; the fingerprint as 16 hexadecimal digits.

    ``component_id`` is the smallest id that can be reached over texts whose fingerprints differ in at
    most ``distance`` bits. Words end at white space; capitals A to Z count as small letters. Null, empty
    and blank texts have fingerprint zero and are linked like others. Rows that repeat an id are judged
    each for itself. Rows without an id are linked too, but name no component: it is null if none of its
    rows has an id. Other columns are ignored.
    """
    found = fingerprints(docs, id_column, text_column).checkpoint()
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    linked = connected_components(close_fingerprints(prints, distance, crowd).checkpoint())
    members = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    firsts = members.groupBy("component").agg(F.min("first").alias("component_id"))
    named = members.join(firsts, "component").select("fingerprint", "component_id").checkpoint()
    return found.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
