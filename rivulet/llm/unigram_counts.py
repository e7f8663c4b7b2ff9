"""Token counts under a unigram tokenizer, scored once per shared prefix.

The best split of a piece into vocabulary entries is found from left to right: the best score of
a prefix depends on that prefix alone. So the distinct pieces of a batch are walked as a trie, in
sorted order with the scores of the current path on a stack, and every node is scored once for
all pieces below it. The token count at a piece's last node is its result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.pretokens import BEFORE_WORD, MAX_KEPT_LENGTH, MAX_KEPT_WORDS, SPLIT_PATTERN, once_per_worker, read_ranks

SLICE_CHARS = 8_000_000


def zipf_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities for a vocabulary that states frequency ranks only, by Zipf's law.

    Single bytes stand first in a rank file because every text needs them, not because they are
    frequent tokens; they count as the rarest.
    """
    total = math.log(sum(1 / (r + 1) for r in range(len(ranks))))
    return {token: -math.log((rank if len(token) > 1 else len(ranks)) + 1) - total for token, rank in ranks.items()}


def piece_counts(pieces: Iterable[bytes], scores: dict[bytes, float]) -> dict[bytes, int]:
    """``piece -> number of tokens`` in its best-scoring split; of equal scores, the longer last token.

    Every single byte must have a score, so that every piece has a split.
    """
    longest = max(map(len, scores))
    counts: dict[bytes, int] = {}
    best, tokens, path = [0.0], [0], b""
    for piece in sorted(set(pieces)):
        shared = len(commonprefix((path, piece)))
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(piece) + 1):
            top, n = -math.inf, 0
            for start in range(max(0, end - longest), end):
                score = scores.get(piece[start:end])
                if score is not None and best[start] + score > top:
                    top, n = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(n)
        counts[piece] = tokens[-1]
        path = piece
    return counts


class WordCounts:
    """Counts tokens of texts, keeping the counts of words between batches."""

    def __init__(self, scores: dict[bytes, float]):
        import regex

        self.scores, self.pieces_of = scores, regex.compile(SPLIT_PATTERN).findall
        self.kept: dict[str, int] = {}

    def of_texts(self, texts: list[str]) -> list[int]:
        parts = [BEFORE_WORD.split(text) for text in texts]
        heads = {words[0] for words in parts}
        new = set(chain.from_iterable(words[1:] for words in parts)) - self.kept.keys()
        split = {part: [p.encode() for p in self.pieces_of(part)] for part in chain(heads, (" " + w for w in new))}
        counts = piece_counts(chain.from_iterable(split.values()), self.scores)
        of_part = {part: sum(map(counts.__getitem__, pieces)) for part, pieces in split.items()}
        self.kept.update((w, of_part[" " + w]) for w in new)
        totals = [of_part[words[0]] + sum(map(self.kept.__getitem__, words[1:])) for words in parts]
        if len(self.kept) > MAX_KEPT_WORDS:
            self.kept.clear()
        else:
            for w in new:
                if len(w) > MAX_KEPT_LENGTH:
                    del self.kept[w]
        return totals


def slices(texts: list[str], chars: int) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``chars`` characters or one longer text."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > chars:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def count_tokens(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_tokens`` for every row: tokens of the whole text in its best unigram split.

    The vocabulary is a byte-level rank file, scored by ``zipf_scores``. A null or empty text has
    0 tokens; rows that repeat an id, or have none, are counted like any other; other columns
    are ignored.
    """
    spark = docs.sparkSession
    scores = spark.sparkContext.broadcast(zipf_scores(read_ranks(spark, ranks_file)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = once_per_worker(WordCounts, scores)
        for batch in batches:
            texts = [text or "" for text in batch[1].to_pylist()]
            counts = [n for part in slices(texts, SLICE_CHARS) for n in words.of_texts(part)]
            yield pa.record_batch([batch[0], pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_tokens long")
