"""Groups spelling variants: words that are one letter apart, each with the usual form it stands for.

The words of a corpus are a finite language. Its minimal acceptor, composed with a transducer that changes,
adds or drops one letter, and with the acceptor again, accepts exactly the pairs of words that are one edit
apart. No task holds the whole acceptor: a pair agrees in all but one quarter of its letters, so the
composition is cut up by the state that the other letters lead to, and each part is enumerated alone.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import combinations
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = "a-zA-ZÀ-ÿ"
MIN_LETTERS, MIN_USES, DOMINANCE = 7, 2, 10
PARTS = 4
SHORT = 8
KEPT_WORDS = 200_000


def word_uses(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, n``: how often each word of at least ``min_letters`` letters occurs, A to Z in lower case."""
    word = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(uses.keys(), pa.string()), pa.array(uses.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch[0]:
                uses.update(m[0] for m in word.finditer((text.as_py() or b"").lower().decode("utf-8", "replace")))
                if len(uses) > KEPT_WORDS:
                    yield counted()
                    uses.clear()
        yield counted()

    found = docs.select(F.col(text_column).cast("binary")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def minimal_acceptor(words: list[str]) -> tuple[list[dict[str, int]], int]:
    """``states, start`` of the smallest acceptor of these words.

    A state maps letters to states; the empty string stands for the end of a word. States with the same
    continuations are one state.
    """
    states: list[dict[str, int]] = []
    known: dict[tuple, int] = {}

    def state(tails: list[str]) -> int:
        after = defaultdict(list)
        for tail in tails:
            after[tail[:1]].append(tail[1:])
        arcs = {letter: state(rest) if letter else -1 for letter, rest in sorted(after.items())}
        place = known.setdefault(tuple(arcs.items()), len(states))
        if place == len(states):
            states.append(arcs)
        return place

    return states, state(words)


def one_edit_pairs(words: list[str]) -> set[tuple[str, str]]:
    """``(shorter or smaller, other)`` of all pairs that the acceptor, one edit and the acceptor again accept."""
    states, start = minimal_acceptor(words)

    @cache
    def tails(one: int, other: int) -> list[str]:
        """After the edit: what both states accept."""
        if one == -1:
            return [""]
        return [letter + tail for letter in states[one] if letter in states[other]
                for tail in tails(states[one][letter], states[other][letter])]

    @cache
    def pairs(place: int) -> set[tuple[str, str]]:
        """Before the edit both are in the same state: they read on together, or one edit parts them here."""
        arcs = [(letter, after) for letter, after in states[place].items() if letter]
        found = {(letter + one, letter + other) for letter, after in arcs for one, other in pairs(after)}
        found |= {(a + tail, b + tail) for (a, one), (b, other) in combinations(arcs, 2) for tail in tails(one, other)}
        return found | {(tail, letter + tail) for letter, after in arcs for tail in tails(place, after)}

    return pairs(start)


def near_pairs(words: list[str], size: int) -> set[tuple[str, str]]:
    """Pairs one edit apart, the shorter first, among distinct words of ``size`` letters and one more.

    Two words of ``size + 1`` letters are left out. Long words are halved: one half is equal in both.
    """
    if size <= SHORT:
        return {pair for pair in one_edit_pairs(words) if len(pair[0]) == size}
    half = size // 2
    found = set()
    for first in (True, False):
        alike = defaultdict(list)
        for word in words:
            cut = half + (len(word) - size) * (not first)
            alike[word[:half] if first else word[cut:]].append(word[half:] if first else word[:cut])
        for same, rest in alike.items():
            if len(rest) > 1:
                found |= {(same + a, same + b) if first else (a + same, b + same)
                          for a, b in near_pairs(rest, size - half if first else half)}
    return found


def near_words(vocabulary: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, near, near_n``: all pairs of words one edit apart, in both directions, once each."""
    # Each word stands with those of its length and one letter more, and with those of one letter less.
    placed = (vocabulary.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(2 * PARTS - 1))))
              .selectExpr("word", "n", f"place % {PARTS} AS part", f"place div {PARTS} AS more")
              .selectExpr("*", "cast(char_length(word) - more AS int) AS size").where(F.col("size") >= min_letters)
              .selectExpr("*", f"cast(part * size div {PARTS} AS int) AS begin", f"cast((part + 1) * size div {PARTS} AS int) AS end")
              .selectExpr("*", "concat(left(word, begin), substring(word, cast(end + more + 1 AS int))) AS around"))
    groups = placed.groupBy("size", "part", "begin", "end", "around").agg(
        F.collect_list("word").alias("words"), F.collect_list("n").alias("uses")).where(F.size("words") > 1)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for size, part, begin, end, words, uses in zip(*(batch[c].to_pylist() for c in
                                                             ("size", "part", "begin", "end", "words", "uses")), strict=True):
                middles = {word[begin: end + len(word) - size]: (word, n) for word, n in zip(words, uses, strict=True)}
                for one, other in near_pairs([*middles], end - begin):
                    # A letter added at the end of this part is one added at the start of the next.
                    if len(one) < len(other) and part < PARTS - 1 and len(commonprefix((one, other))) == len(one):
                        continue
                    (a, a_n), (b, b_n) = middles[one], middles[other]
                    rows += (a, b, b_n), (b, a, a_n)
            columns = zip(*rows, strict=True) if rows else [()] * 3
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)],
                                  ["word", "near", "near_n"])

    return groups.drop("around").mapInArrow(compare, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for each row of ``word, form``: where following the forms ends."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, text_column: str = "text", min_letters: int = MIN_LETTERS, min_uses: int = MIN_USES,
                      dominance: int = DOMINANCE) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``min_letters`` letters that occurs ``min_uses`` times.

    Words are unbroken runs of letters, A to Z in lower case. ``n_near`` words are one edit away; ``form`` is
    the most frequent of them (of equal ones the first in code-point order) if it occurs ``dominance`` times as
    often, ``form_n`` times; otherwise both are null. ``root`` is the last form of forms, or the word itself.
    Null and empty texts have no words; an empty table gives no rows. Other columns are ignored.
    """
    vocabulary = word_uses(docs, text_column, min_letters).where(F.col("n") >= min_uses).checkpoint()
    near = near_words(vocabulary, min_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    usual = -F.col("best.minus_n") >= dominance * F.col("n")
    found = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n")).checkpoint()
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
