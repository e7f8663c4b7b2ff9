"""Splitting text into the pieces that byte-level BPE treats separately, with results kept per word.

The split pattern never joins a non-space character to white space after it, and a run of white
space gives up at most its last character, a plain space, to the word behind it. So a text may
be cut before every space that a visible character follows, and each part encoded on its own.
Words repeat, so what was computed for a part is kept and reused.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession

# The split pattern that belongs to the public byte-level vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

MAX_KEPT_WORDS = 600_000
MAX_KEPT_LENGTH = 64

BEFORE_WORD = re.compile(r" (?=\S)")


class SpaceRun(Exception):
    """A space is followed by white space or the end of the text, where no cut is allowed."""


class KeptWords(dict):
    """``word -> compute(" " + word)``, computed at first use; emptied when it is full."""

    def __init__(self, compute: Callable[[str], bytes], max_words: int = MAX_KEPT_WORDS):
        super().__init__()
        self.compute = compute
        self.max_words = max_words

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise SpaceRun
        value = self.compute(" " + word)
        if len(word) <= MAX_KEPT_LENGTH:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = value
        return value

    def of_text(self, text: str) -> bytes:
        """The values of all parts of ``text``, joined in order."""
        head, *words = text.split(" ")
        try:
            return self.compute(head) + b"".join(map(self.__getitem__, words))
        except SpaceRun:
            head, *words = BEFORE_WORD.split(text)
            return self.compute(head) + b"".join(map(self.__getitem__, words))


_built: dict[str, tuple[Any, Any]] = {}


def once_per_worker(build: Callable[[Any], Any], shared: Broadcast) -> Any:
    """``build(shared.value)``, kept for the later tasks of this Python worker."""
    name = f"{build.__module__}.{build.__qualname__}"
    made_from, built = _built.get(name, (None, None))
    if made_from is not shared.value:
        built = build(shared.value)
        _built[name] = shared.value, built
    return built


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """``token bytes -> rank`` of a rank file: base64 token, space, rank on each line.

    A vocabulary is a bounded file of some ten thousand lines; Spark reads it, so it may lie in
    any store that Spark knows.
    """
    lines = (row.value.split() for row in spark.read.text(as_uri(path)).toLocalIterator())
    return {base64.b64decode(token): int(rank) for token, rank in (x for x in lines if len(x) == 2)}


def as_uri(path: str) -> str:
    """An absolute local path as a file address, so a cluster's default store doesn't matter."""
    return f"file://{path}" if path.startswith("/") else path
