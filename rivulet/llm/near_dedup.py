"""Near duplicates by order MinHash, verified by banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often it came before. A
sketch keeps the few shingles that one hash function ranks lowest, in the order in which they
stand in the text, so two texts share it only if they hold the same shingles in the same order.
Texts that share one of several sketches are candidates; so are texts of few shingles that are equal
but for one on either side. Candidates are compared with all others
of their connected group, in blocks of bounded size: those that share enough shingles are aligned,
and linked if the aligned shingles are a large enough part of all. A class of near duplicates is a
connected component of these links.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import words
from rivulet.llm.bitmap import bitmap_of, mark_known
from rivulet.llm.unigram_counts import slices
from rivulet.operators.graph import connected_components

SKETCHES, KEPT = 16, 4
FEW_SHINGLES = range(4, 12)  # fewer are similar only if equal
SLICE_CHARS = 1_500_000
BLOCK_TEXTS, BLOCK_WORDS = 128, 500_000
SIMILARITY = 0.8


def order_sketches(labelled: np.ndarray, counts: np.ndarray, sketches: int = SKETCHES, kept: int = KEPT) -> np.ndarray:
    """One row per text that has shingles, one column per sketch.

    A text with fewer than ``kept`` shingles keeps them all, so its sketches are all alike.
    """
    counts = counts[counts > 0]
    starts = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(counts)), counts)
    none = np.uint64((1 << 64) - 1)
    out = np.empty((len(counts), sketches), np.uint64)
    for k in range(sketches):
        ranks = (labelled ^ words.mix(np.uint64([k + 1]))) * np.uint64(0xD6E8FEB86659FD93)
        places = np.full((len(counts), kept), len(labelled))
        for n in range(min(kept, counts.max(initial=0))):
            lowest = np.flatnonzero(ranks == np.minimum.reduceat(ranks, starts)[text])
            lowest = lowest[ranks[lowest] != none]
            places[text[lowest], n] = lowest
            ranks[lowest] = none
        places.sort(axis=1)
        chosen = np.append(labelled, np.uint64(0))[places]
        out[:, k] = words.mix((chosen * words._UP[1: kept + 1]).sum(axis=1, dtype=np.uint64) + np.uint64(k))
    return out


def all_but_one(labelled: np.ndarray) -> np.ndarray:
    """Hashes of a text's set of shingles, whole and with each one left out."""
    total = labelled.sum(dtype=np.uint64)
    return words.mix(np.append(total - labelled, total))


def sketch_texts(docs: DataFrame, sketches: int = SKETCHES, kept: int = KEPT) -> DataFrame:
    """``doc_id, content, n_words, sketches`` for each row of ``doc_id, text``; content is equal for the same words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices([text or "" for text in batch[1].to_pylist()], SLICE_CHARS):
                hashes, counts = words.word_hashes(texts)
                shingles, sizes = words.shingles(hashes, counts)
                labelled, shingle_ends = words.occurrence_labelled(shingles, sizes), np.cumsum(sizes)
                found = iter(order_sketches(labelled, sizes, sketches, kept).view(np.int64))
                ends = np.cumsum(counts)
                contents = [blake2b(hashes[end - n: end].tobytes(), digest_size=16).digest()
                            for n, end in zip(counts, ends, strict=True)]
                rows = [next(found) if size else [] for size in sizes]
                for i in np.flatnonzero(np.isin(sizes, FEW_SHINGLES)):
                    end = shingle_ends[i]
                    rows[i] = np.append(rows[i], all_but_one(labelled[end - sizes[i]: end]).view(np.int64))
                yield pa.record_batch([batch[0].slice(at, len(texts)), pa.array(contents, pa.binary()), pa.array(counts, pa.int64()),
                                       pa.array(rows, pa.list_(pa.int64()))], ["doc_id", "content", "n_words", "sketches"])
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, content binary, n_words long, sketches array<long>")


def aligned(one: list[int], other: list[int], band: int) -> int:
    """Length of the longest common subsequence whose members are at most ``band`` places apart.

    The row of the alignment table is one integer: bit ``k`` stands for place ``i - band + k`` of
    ``other``, and is 0 where the alignment grows by one. Places that leave the band are counted.
    """
    places = defaultdict(list)
    for j, item in enumerate(other):
        places[item].append(j)
    width = 2 * band + 1
    row = full = (1 << width) - 1
    length = 0
    for i, item in enumerate(one):
        same = sum(1 << j - i + band for j in places.get(item, ()) if -band <= j - i <= band)
        if same:
            row = (row + (row & same) | row & ~same) & full
        length += not row & 1
        row = row >> 1 | 1 << width - 1
    return length + width - row.bit_count()


def similar(one: np.ndarray, other: np.ndarray, least: float = SIMILARITY) -> bool:
    """Whether the aligned shingles are at least this share of the shingles of both."""
    total = len(one) + len(other)
    needed = least * total / (1 + least)
    # If enough is aligned, so few shingles are left over that no aligned pair is further apart.
    band = int(total - 2 * needed) + 1
    size = min(len(one), len(other))
    if size < needed:
        return False
    differs = np.flatnonzero(one[:size] != other[:size])
    head = int(differs[0]) if len(differs) else size
    differs = np.flatnonzero(one[head:][::-1][: size - head] != other[head:][::-1][: size - head])
    tail = int(differs[0]) if len(differs) else size - head
    middle = aligned(one[head: len(one) - tail].tolist(), other[head: len(other) - tail].tolist(), band)
    return head + middle + tail >= needed - 1e-9


def shared_counts(labelled: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many labelled shingles each pair of texts shares."""
    text = np.repeat(np.arange(len(counts)), counts)
    _, item, copies = np.unique(labelled, return_inverse=True, return_counts=True)
    text, item = text[copies[item] > 1], item[copies[item] > 1]
    _, item = np.unique(item, return_inverse=True)
    order = np.argsort(item, kind="stable")
    text, item = text[order], item[order]
    shared = np.zeros((len(counts), len(counts)), np.float32)
    columns = 4096
    for first in range(0, int(item.max(initial=-1)) + 1, columns):
        part = slice(*np.searchsorted(item, [first, first + columns]))
        holds = np.zeros((len(counts), columns), np.float32)
        holds[text[part], item[part] - first] = 1
        shared += holds @ holds.T
    return shared


def links_within(texts: list[str], side: np.ndarray, least: float = SIMILARITY) -> list[tuple[int, int]]:
    """Links among texts, enough to connect all that are connected by similar pairs.

    ``side``: 0 or 1 for texts of two blocks, 0 for all if there is one. Of two blocks, each of which is
    also given alone, only links between them are returned, and those only that connect more.
    """
    hashes, counts = words.word_hashes(texts)
    plain, sizes = words.shingles(hashes, counts)
    shared = shared_counts(words.occurrence_labelled(plain, sizes), sizes)
    union = sizes[:, None] + sizes[None, :] - shared
    likeness = np.triu(np.divide(shared, union, out=np.zeros_like(shared), where=union > 0), 1)
    one, other = np.nonzero(likeness >= least - 1e-6)
    between = side[one] != side[other]
    order = np.lexsort((-likeness[one, other], between))
    ends = np.cumsum(sizes)
    root = list(range(len(texts)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for i, j in zip(one[order].tolist(), other[order].tolist(), strict=True):
        a, b = find(i), find(j)
        if a != b and similar(plain[ends[i] - sizes[i]: ends[i]], plain[ends[j] - sizes[j]: ends[j]], least):
            root[b] = a
            if side[i] != side[j] or not side.any():
                links.append((i, j))
    return links


def candidate_groups(sketched: DataFrame) -> DataFrame:
    """``doc_id, n_words, component`` of the texts that are connected by shared sketches."""
    buckets = sketched.select("doc_id", F.explode("sketches").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # One edge per text, to the smallest hub of its sketches, and one per pair of hubs that occur together:
    # the texts of a large group have their hubs in common.
    of_text = buckets.join(hubs.select("bucket", "hub"), "bucket").groupBy("doc_id").agg(F.collect_set("hub").alias("hubs"))
    stars = of_text.select(F.explode(F.array_union("hubs", F.array("doc_id"))).alias("doc_id"), F.array_min("hubs").alias("hub")).distinct()
    return sketched.select("doc_id", "n_words").join(
        connected_components(stars).withColumnRenamed("node", "doc_id"), "doc_id")


def similar_links(docs: DataFrame, groups: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``one, other``: links between similar texts of the same candidate group."""
    sizes = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n_words") / BLOCK_WORDS)).cast("int").alias("blocks"))
    placed = groups.join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    marked = mark_known(docs, F.xxhash64("doc_id"), bitmap_of(groups.select(F.xxhash64("doc_id").alias("hash")))).where("marked")
    # Every block meets every other once, and itself.
    cells = (marked.select("doc_id", "text").join(placed, "doc_id")
             .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("doc_id", "text", "component", "block", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high")))

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        side = (cell["block"] != cell["low"]).to_numpy().astype(int)
        ids = cell["doc_id"].to_numpy()
        links = links_within(cell["text"].tolist(), side, least)
        return pd.DataFrame({"one": [ids[i] for i, _ in links], "other": [ids[j] for _, j in links]}, dtype="int64")

    return cells.groupBy("component", "low", "high").applyInPandas(link, "one long, other long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, kept`` for every row: the class of near duplicates, named by its smallest id, which stays.

    Texts of the same words are always of one class; a null text is empty, and all texts without
    words are one class. Ids are expected to be unique; rows that share an id are judged as one.
    A row without an id is its own class (null) and stays. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sketched = sketch_texts(texts.where("doc_id is not null")).checkpoint()
    # Texts of the same words are searched once, under the smallest id.
    distinct = sketched.groupBy("content").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    first = sketched.join(distinct.select("doc_id"), "doc_id", "left_semi")
    groups = candidate_groups(first).checkpoint()
    classes = connected_components(similar_links(texts, groups, least).checkpoint())
    named = distinct.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "content", F.coalesce("component", "doc_id").alias("class_id"))
    found = sketched.select("doc_id", "content").join(named.checkpoint(), "content")
    nameless = texts.where("doc_id is null").select("doc_id", F.col("doc_id").alias("class_id"))
    return found.select("doc_id", "class_id").unionByName(nameless).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))
