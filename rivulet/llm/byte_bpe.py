"""Byte-level BPE encoding in linear time, by backtracking over longest matches, and decoding.

A sequence of tokens is what merging would give exactly when each token is what its own bytes
merge to, and no two neighbours would have merged differently across their border. So a piece
is encoded from left to right with the longest token that fits behind the one before it; where
none fits, the last token is given up for its next shorter prefix. Positions that turned out to
be dead ends are remembered, which keeps the work linear. The Aho-Corasick automaton knows text
only, so bytes are mapped to the Latin-1 characters of the same numbers.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.pretokens import SPLIT_PATTERN, KeptWords, once_per_worker, read_ranks

# Both bound the memory of a Python worker, to some ten megabytes each.
MAX_KEPT_PAIRS = 200_000
MAX_KEPT_WORDS = 250_000


def merge_bytes(piece: bytes, ranks: dict[bytes, int], below: int | None = None) -> list[bytes]:
    """The parts that BPE merges ``piece`` to, by its definition: the lowest rank first.

    ``below``: only merges of a lower rank count.
    """
    parts = [piece[i: i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], 1 << 40), i) for i in range(len(parts) - 1))
        if rank >= (1 << 40 if below is None else below):
            break
        parts[i: i + 2] = [parts[i] + parts[i + 1]]
    return parts


class BytePairEncoder:
    """Encodes pieces of text with one vocabulary of ``token bytes -> rank``."""

    def __init__(self, ranks: dict[bytes, int]):
        import ahocorasick

        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) > 1:
                parts = merge_bytes(token, ranks, below=rank)
                if len(parts) != 2:
                    continue  # merging never makes this token; only a whole piece can be it
                pair = ranks[parts[0]], ranks[parts[1]]
                self.halves[rank], self.merged[pair] = pair, rank
            self.automaton.add_word(token.decode("latin-1"), (len(token), rank))
        self.automaton.make_automaton()
        self.shorter = {rank: self.longest_prefix(self.bytes_of[rank]) for rank in self.halves}

    def longest_prefix(self, token: bytes) -> int:
        """The longest token that merging can make and that is a proper prefix of ``token``."""
        for end in range(len(token) - 1, 1, -1):
            rank = self.ranks.get(token[:end])
            if rank in self.halves:
                return rank
        return self.ranks[token[:1]]

    def may_adjoin(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between these two tokens alone; remembered."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= MAX_KEPT_PAIRS:
                self.fits.clear()
            known = self.fits[left, right] = self.border_holds(left, right)
        return known

    def border_holds(self, left: int, right: int) -> bool:
        """Undo the merges next to the border, latest first, looking for one across it that came earlier.

        A merge across the border happens if it ranks before the merge that took its left part
        away, and not after the one that took its right part: the leftmost of equals goes first.
        """
        left_until, right_until = 1 << 40, 1 << 40
        while True:
            across = self.merged.get((left, right), 1 << 40)
            if across < left_until and across <= right_until and across < 1 << 40:
                return False
            # The later of the two merges is undone first; of equals, the right one.
            if left in self.halves and (left > right or right not in self.halves):
                left_until, left = left, self.halves[left][1]
                right_until = min(right_until, left_until)
            elif right in self.halves:
                right_until, right = right, self.halves[right][0]
                left_until = min(left_until, right_until + 1)
            else:
                return True

    def encode(self, piece: bytes) -> list[int]:
        """The ranks that BPE gives one piece of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        longest = [0] * len(piece)
        sizes = [0] * len(piece)
        for end, (size, rank) in self.automaton.iter(piece.decode("latin-1")):
            start = end + 1 - size
            if size > sizes[start]:
                sizes[start], longest[start] = size, rank
        open_at = bytearray(b"\x01") * (len(piece) + 1)
        tokens: list[int] = []
        at, token = 0, longest[0] if piece else 0
        while at < len(piece):
            end = at + len(self.bytes_of[token])
            if open_at[end] and (not tokens or self.may_adjoin(tokens[-1], token)):
                tokens.append(token)
                at = end
                token = longest[at] if at < len(piece) else 0
            elif token in self.shorter:
                token = self.shorter[token]
            else:
                open_at[at] = 0
                token = tokens.pop()
                at -= len(self.bytes_of[token])
        return tokens


def kept_ids(ranks: dict[bytes, int]) -> KeptWords:
    """Words with their ids, as little-endian 32-bit integers."""
    import regex

    encoder, pieces_of = BytePairEncoder(ranks), regex.compile(SPLIT_PATTERN).findall
    return KeptWords(lambda part: array(
        "I", [i for piece in pieces_of(part) for i in encoder.encode(piece.encode())]).tobytes(),
        MAX_KEPT_WORDS)


def encode_texts(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row: the whole text's ids as little-endian 32-bit integers.

    A null or empty text has no ids (empty binary). Rows that repeat an id, or have none, are
    encoded like any other; other columns are ignored. Memory per task: one batch of texts and
    the kept words.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, ranks_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = once_per_worker(kept_ids, ranks)
        for batch in batches:
            ids = [words.of_text(text or "") for text in batch[1].to_pylist()]
            yield pa.record_batch([batch[0], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``doc_id, ids, bytes`` for rows of ``encode_texts``: the bytes that the ids stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(encoded.sparkSession, ranks_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_of = {rank: token for token, rank in ranks.value.items()}.__getitem__
        for batch in batches:
            texts = [b"".join(map(bytes_of, memoryview(ids or b"").cast("I"))) for ids in batch[1].to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, bytes binary")
