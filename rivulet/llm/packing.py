"""Packing token sequences into fixed windows by the sum-of-squares rule.

Every document is encoded and ended with one closing id. Whole windows are cut off first; the
rest goes to the open window whose new fill level keeps the sum of squared counts of open
windows per level smallest, which keeps levels that complement each other in stock. Each task
packs the documents it reads, with no shuffle, and needs memory only for its open windows: when
there are too many, and at the end, they are refilled with cuts. What then remains is cut into
sequences of a power of two, which need no padding.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.pretokens import SPLIT_PATTERN, KeptWords, as_uri, once_per_worker

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
PIECES_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                          ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                          ("sequence_id", pa.int64()), ("offset", pa.int64())])
MAX_KEPT_WORDS = 200_000  # workers outlive the job, so the words stay in memory beside later jobs
MAX_OPEN_WINDOWS = 1024


def byte_of_character() -> dict[str, int]:
    """The printable characters that stand for bytes in a byte-level vocabulary's JSON file.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, take the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


def vocabulary_ranks(tokenizer_json: str) -> dict[bytes, int]:
    """``token bytes -> id`` of a byte-level BPE tokenizer file whose ids follow merge order."""
    model = json.loads(tokenizer_json)
    special = {t["content"] for t in model.get("added_tokens", [])}
    byte_of = byte_of_character()
    return {bytes(byte_of[c] for c in token): i
            for token, i in model["model"]["vocab"].items() if token not in special}


class SumOfSquares:
    """Open windows by fill level, and the choice among them.

    A piece is ``(doc_id, start, ids, doc_tokens)``, ids as little-endian 32-bit integers.
    """

    def __init__(self, window: int, max_open: int = MAX_OPEN_WINDOWS):
        self.window, self.max_open = window, max_open
        self.counts = np.zeros(window + 1, np.int64)
        self.levels: list[list[list[tuple]]] = [[] for _ in range(window)]
        self.n_open = 0

    def level_for(self, size: int) -> int:
        """The fill level (0: a new window) that a piece of ``size`` tokens is added to."""
        fits = self.counts[: self.window - size + 1]
        after = self.counts[size:] + 0
        # (n + 1)^2 - n^2 for the level reached, (n - 1)^2 - n^2 for the level left.
        change = 2 * after + 1
        change[-1] = 0  # a full window is no longer open
        change[1:] += 1 - 2 * fits[1:]
        change[1:][fits[1:] == 0] = np.iinfo(np.int64).max
        # Among equals the fullest window wins, which closes windows earlier.
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def add(self, piece: tuple) -> Iterator[list[tuple]]:
        """Place one piece, shorter than a window; yields the sequences that this completes."""
        size = len(piece[2]) // 4
        level = self.level_for(size)
        if level:
            pieces = self.levels[level].pop()
            self.counts[level] -= 1
            self.n_open -= 1
        else:
            pieces = []
        pieces.append(piece)
        if level + size == self.window:
            yield pieces
            return
        self.levels[level + size].append(pieces)
        self.counts[level + size] += 1
        self.n_open += 1
        if self.n_open > self.max_open:
            yield from self.refill(last=False)

    def refill(self, last: bool) -> Iterator[list[tuple]]:
        """Join all open windows, cutting pieces, into full windows; at most one stays open.

        ``last``: the one that would stay open becomes sequences of a power of two instead.
        """
        pieces = [p for level in reversed(self.levels) for w in level for p in w]
        self.__init__(self.window, self.max_open)
        left = sum(len(p[2]) for p in pieces) // 4
        while left:
            if left < self.window and not last:
                self.levels[left].append(pieces)
                self.counts[left] = self.n_open = 1
                return
            room = min(self.window, 1 << (left.bit_length() - 1)) if left < self.window else self.window
            left -= room
            sequence = []
            while room:
                doc_id, start, ids, total = pieces.pop()
                size = min(room, len(ids) // 4)
                sequence.append((doc_id, start, ids[: 4 * size], total))
                if 4 * size < len(ids):
                    pieces.append((doc_id, start + size, ids[4 * size:], total))
                room -= size
            yield sequence


def pack_encoded(documents: Iterator[tuple[int | None, bytes]], window: int,
                 max_open: int = MAX_OPEN_WINDOWS) -> Iterator[list[tuple]]:
    """Sequences, each a list of pieces, that hold every id of ``(doc_id, ids)`` exactly once."""
    packer = SumOfSquares(window, max_open)
    for doc_id, ids in documents:
        total, start = len(ids) // 4, 0
        while total - start >= window:
            yield [(doc_id, start, ids[4 * start: 4 * (start + window)], total)]
            start += window
        if start < total:
            yield from packer.add((doc_id, start, ids[4 * start:], total))
    yield from packer.refill(last=True)


def kept_ids(ranks: dict[bytes, int]) -> KeptWords:
    """Words with their ids, as little-endian 32-bit integers."""
    import tiktoken

    encode = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                               special_tokens={}).encode_ordinary
    return KeptWords(lambda part: array("I", encode(part)).tobytes(), MAX_KEPT_WORDS)


def pack_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                   text_column: str = "text", window: int = 2048, end_id: int = 1) -> DataFrame:
    """All documents as pieces of packed sequences.

    ``tokenizer_file`` is the JSON file of a byte-level BPE tokenizer. Returns a row per piece:
    ``doc_id, start`` (ids of the document before it), ``length, ids`` (little-endian 32-bit
    integers), ``doc_tokens`` (with the closing id), ``sequence_id, offset`` (position in the
    sequence). A null or empty text is its closing id alone; rows that repeat an id, or have
    none, are packed like any other; other columns are ignored; no rows give no rows.
    Sequence ids are unique, not gapless.
    """
    spark = docs.sparkSession
    model = "\n".join(r.value for r in spark.read.text(as_uri(tokenizer_file), wholetext=True).collect())
    ranks = spark.sparkContext.broadcast(vocabulary_ranks(model))
    closing = array("I", [end_id]).tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = once_per_worker(kept_ids, ranks)
        documents = ((doc_id, words.of_text(text or "") + closing) for batch in batches
                     for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        sequence_id = TaskContext.get().partitionId() << 40
        rows, held = [], 0
        for sequence in pack_encoded(documents, window):
            offset = 0
            for doc_id, start, ids, total in sequence:
                size = len(ids) // 4
                rows.append((doc_id, start, size, ids, total, sequence_id, offset))
                offset += size
            sequence_id += 1
            held += offset
            if held > 1_000_000:
                yield as_batch(rows)
                rows, held = [], 0
        if rows:
            yield as_batch(rows)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(pack, PIECES)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES_ARROW, strict=True)],
                           schema=PIECES_ARROW)
