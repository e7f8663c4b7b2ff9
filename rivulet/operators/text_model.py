"""The sentiment text chain as a fitted model: document, sentences, tokens, lemmas, score.

Tokenizing runs as built-in Spark expressions. Dictionary lookups are the costly step: a
Spark map literal is searched linearly, so lookups in a dictionary of thousands of entries
would dominate the job. The model therefore ships both dictionaries to the executors once,
as a broadcast of plain Python dicts, and looks tokens up in Arrow-batched pandas UDFs: no
shuffle, one row out per row in, the same on a table and a stream.

Broadcasting needs a known bound, so dictionaries of more than ``max_broadcast_entries``
entries raise an error. The caller may then choose ``lookup="join"``: tokens are exploded,
joined to the dictionaries, and regrouped per message, which handles dictionaries of any size
in batches at the price of shuffles.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions import sentiment as S
from rivulet.functions import text as X
from rivulet.operators.dictionaries import load_lemma_dictionary, load_sentiment_lexicon

#: Largest number of dictionary plus lexicon entries shipped to every executor. Each Python
#: worker holds its own copy as dicts (roughly 100 bytes an entry), so this bound keeps the
#: copies at tens of megabytes per worker.
DEFAULT_MAX_BROADCAST_ENTRIES = 500_000

#: Doublings or halvings that count; counts of words times this still fit a double.
MAX_EXPONENT = 900

_CLASS_INDEX = {c: i for i, c in enumerate(S.CLASSES)}

# The lookup helpers travel with the UDFs, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Phrases(NamedTuple):
    """An automaton that finds all terms of a lexicon in one pass over a list of words (Aho and Corasick, 1975).

    ``arcs[state]`` maps the next word to a state; without one the search goes on from ``shorter[state]``, which
    stands for the longest ending that may still begin a term. ``found[state]``: length and class of each
    term that ends there.
    """

    arcs: list[dict[str, int]]
    shorter: list[int]
    found: list[list[tuple[int, int]]]

    def step(self, state: int, word: str | None) -> int:
        while state and word not in self.arcs[state]:
            state = self.shorter[state]
        return self.arcs[state].get(word, 0)


def phrases(terms: dict[str, str]) -> Phrases:
    """The automaton of ``term -> class``; the words of a term are parted by single spaces."""
    automaton = Phrases([{}], [0], [[]])
    for term, cls in terms.items():
        state, words = 0, term.split(" ")
        for word in words:
            if word not in automaton.arcs[state]:
                automaton.arcs[state][word] = len(automaton.arcs)
                for part, empty in zip(automaton, ({}, 0, []), strict=True):
                    part.append(empty)
            state = automaton.arcs[state][word]
        automaton.found[state].append((len(words), _CLASS_INDEX[cls]))
    level = list(automaton.arcs[0].values())
    while level:
        # Endings are shorter than what they end, so those of a level are known before the next.
        for state in level:
            automaton.found[state].extend(automaton.found[automaton.shorter[state]])
            for word, after in automaton.arcs[state].items():
                automaton.shorter[after] = automaton.step(automaton.shorter[state], word)
        level = [after for state in level for after in automaton.arcs[state].values()]
    return automaton


def _lemmas_of(tokens, forms):
    get = forms.get
    return [None if w is None else get(w, w) for w in tokens]


def _match_classes(lemmas, automaton):
    """Yield ``(start, length, class index)`` for every lexicon match, overlaps included."""
    state = 0
    for i, word in enumerate(lemmas):
        state = automaton.step(state, word)
        for size, c in automaton.found[state]:
            yield i + 1 - size, size, c


def score_lemmas(lemmas, automaton):
    """``(positive - negative) * 2^(increment - decrement) * (-1)^revert``; None without lemmas.

    The exponent is held within what a double can carry, so the sign survives in any text.
    """
    if lemmas is None or len(lemmas) == 0:
        return None
    counts = [0, 0, 0, 0, 0]
    for _, _, c in _match_classes(lemmas, automaton):
        counts[c] += 1
    pos, neg, inc, dec, rev = counts
    return (pos - neg) * 2.0 ** max(-MAX_EXPONENT, min(MAX_EXPONENT, inc - dec)) * (-1.0) ** rev + 0.0


def _one_arg(fn):
    return lambda x: fn(x)


def _lookup_in(term_map: Column):
    return lambda g: F.try_element_at(term_map, g)


def _equals(value: str):
    return lambda x: x == F.lit(value)


def _class_found():
    return lambda pair: pair.getField("c").isNotNull()


def _field(name: str):
    return lambda pair: pair.getField(name)


class SentimentModel:
    """Rule-based sentiment over caller-supplied dictionaries, fitted once per job.

    ``lemmas`` holds ``(form, lemma)`` rows and ``lexicon`` ``(term, class)`` rows, as the
    loaders in :mod:`rivulet.operators.dictionaries` return them. ``tie`` labels a zero
    score: 'positive' by default, or 'neutral' to encode it as 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        lemmas: DataFrame,
        lexicon: DataFrame,
        tie: str = S.POSITIVE,
        max_broadcast_entries: int = DEFAULT_MAX_BROADCAST_ENTRIES,
        lookup: str = "broadcast",
    ):
        self.spark = spark
        self.tie = tie
        self.lemma_table = lemmas
        self.lexicon_table = lexicon
        self.strategy = lookup
        if lookup == "join":
            return
        # One bounded action per dictionary: at most max_broadcast_entries + 1 rows of each
        # ever reach the driver.
        forms = {r["form"]: r["lemma"] for r in lemmas.select("form", "lemma").limit(max_broadcast_entries + 1).collect()}
        terms = {r["term"]: r["class"] for r in lexicon.select("term", "class").limit(max_broadcast_entries + 1).collect()}
        if len(forms) + len(terms) > max_broadcast_entries:
            raise ValueError(f"the dictionaries have more than {max_broadcast_entries} entries; "
                             "raise max_broadcast_entries or pass lookup='join'")
        self._tables = spark.sparkContext.broadcast((forms, tuple(phrases(terms))))
        self._build_udfs()

    @classmethod
    def from_lines(cls, spark, lemma_lines: DataFrame, lexicon_lines: DataFrame, **kw):
        """Fit from raw dictionary text lines ``(line_no, value)``."""
        return cls(spark, load_lemma_dictionary(lemma_lines),
                   load_sentiment_lexicon(lexicon_lines), **kw)

    # -- broadcast lookups -------------------------------------------------------------

    def _build_udfs(self) -> None:
        tables = self._tables

        @F.pandas_udf(T.ArrayType(T.StringType()))
        def lemmatize_udf(tokens: pd.Series) -> pd.Series:
            forms = tables.value[0]
            return pd.Series(
                [None if t is None else _lemmas_of(t, forms) for t in tokens], dtype=object
            )

        @F.pandas_udf(T.DoubleType())
        def score_udf(tokens: pd.Series) -> pd.Series:
            forms, automaton = tables.value[0], Phrases(*tables.value[1])
            out = [
                None if t is None else score_lemmas(_lemmas_of(t, forms), automaton)
                for t in tokens
            ]
            return pd.Series(out, dtype="float64")

        @F.pandas_udf(T.ArrayType(T.StringType()))
        def matches_udf(tokens: pd.Series) -> pd.Series:
            forms, automaton = tables.value[0], Phrases(*tables.value[1])
            out = []
            for t in tokens:
                if t is None:
                    out.append(None)
                    continue
                lem = _lemmas_of(t, forms)
                out.append([" ".join(lem[i:i + k])
                            for i, k, _ in _match_classes(lem, automaton)])
            return pd.Series(out, dtype=object)

        self._lemmatize_udf = lemmatize_udf
        self._score_udf = score_udf
        self._matches_udf = matches_udf

    # -- column API (broadcast lookups) ------------------------------------

    def _require_lookup(self) -> None:
        if self.strategy == "join":
            raise ValueError(
                "this model joins its dictionaries; use the DataFrame methods with id_cols"
            )

    def lemmas_col(self, tokens: Column) -> Column:
        """Lemma of every token: the lower-cased token looked up as a form, else itself."""
        self._require_lookup()
        return self._lemmatize_udf(X.lower_all(tokens))

    def score_col(self, tokens: Column) -> Column:
        """Lexicon score of a token list; null when there are no tokens."""
        self._require_lookup()
        return self._score_udf(X.lower_all(tokens))

    def matched_terms_col(self, tokens: Column) -> Column:
        """Every lexicon match of a token list, as the matched term, repeats kept."""
        self._require_lookup()
        return self._matches_udf(X.lower_all(tokens))

    # -- DataFrame API (either strategy) ----------------------------------------------

    def with_lemmas(self, df: DataFrame, tokens: str = "tokens", out: str = "lemmas",
                    id_cols: Sequence[str] = ()) -> DataFrame:
        if self.strategy != "join":
            return df.withColumn(out, self.lemmas_col(F.col(tokens)))
        return self._join_lemmas(df, tokens, out, id_cols)

    def with_score(self, df: DataFrame, tokens: str = "tokens", out: str = "score",
                   id_cols: Sequence[str] = ()) -> DataFrame:
        if self.strategy != "join":
            return df.withColumn(out, self.score_col(F.col(tokens)))
        return self._join_score(df, tokens, out, id_cols)

    def with_sentiment(self, df: DataFrame, text: str = "text", out: str = "sentimentScore",
                       id_cols: Sequence[str] = ()) -> DataFrame:
        """Whole chain, text to integer sentiment; one row out per row in, never null."""
        tmp_tokens, tmp_score = "__tokens", "__score"
        scored = self.with_score(
            df.withColumn(tmp_tokens, X.tokenize_text(F.col(text))),
            tmp_tokens, tmp_score, id_cols)
        labels = S.labels(S.label(F.col(tmp_score), self.tie))
        return scored.withColumn(out, S.sentiment_to_int(labels)).drop(tmp_tokens, tmp_score)

    # -- join strategy for oversized dictionaries (batch) -----------------------------

    def _exploded_lemmas(self, df: DataFrame, tokens: str, id_cols: Sequence[str]) -> DataFrame:
        if not id_cols:
            raise ValueError("the join strategy needs id_cols that identify each row")
        ids = [F.col(c) for c in id_cols]
        exploded = df.select(*ids, F.posexplode(X.lower_all(F.col(tokens))).alias("pos", "w"))
        forms = self.lemma_table.select(F.col("form").alias("w"), "lemma")
        return exploded.join(forms, "w", "left").select(
            *id_cols, "pos", F.coalesce("lemma", "w").alias("lemma"))

    def _regrouped(self, df, tokens, id_cols):
        lem = self._exploded_lemmas(df, tokens, id_cols)
        grouped = lem.groupBy(*id_cols).agg(
            F.array_sort(F.collect_list(F.struct("pos", "lemma"))).alias("__pairs"))
        return grouped.select(*id_cols, F.col("__pairs.lemma").alias("__lemma_list"))

    def _join_lemmas(self, df, tokens, out, id_cols):
        grouped = self._regrouped(df, tokens, id_cols)
        joined = df.join(grouped, list(id_cols), "left")
        value = F.when(F.col(tokens).isNull(), F.lit(None)).when(
            F.size(tokens) == 0, F.array().cast("array<string>")).otherwise(F.col("__lemma_list"))
        return joined.withColumn(out, value).drop("__lemma_list")

    def _join_matches(self, df, tokens, id_cols):
        """``id_cols..., term, class`` for every lexicon match, by joins."""
        grouped = self._regrouped(df, tokens, id_cols)
        lex = self.lexicon_table.select(
            "term", F.split("term", " ").alias("words"), F.size(F.split("term", " ")).alias("k"), "class")
        lengths = [r["k"] for r in lex.select("k").distinct().collect()]

        def grams_of(k: int) -> Column:
            starts = F.when(F.size("__lemma_list") >= k,
                            F.sequence(F.lit(1), F.size("__lemma_list") - k + 1))
            return F.coalesce(F.transform(starts, lambda i: F.slice("__lemma_list", i, k)),
                              F.array().cast("array<array<string>>"))

        grams = grouped.select(*id_cols, F.explode(F.array(
            *[grams_of(k) for k in lengths] or [F.array().cast("array<array<string>>")])).alias("g"))
        grams = grams.select(*id_cols, F.explode("g").alias("words")).where(F.size("words") > 0)
        return grams.join(lex.drop("k"), "words").drop("words")

    def term_hits(self, df: DataFrame, tokens: str = "tokens",
                  id_cols: Sequence[str] = ()) -> DataFrame:
        """``term, n_matches, n_messages`` over all rows, for terms with at least one match.

        Each row contributes one record per distinct matched term, so the final counts are
        partial aggregations however often a term occurs.
        """
        if self.strategy != "join":
            m = df.select(self.matched_terms_col(F.col(tokens)).alias("m"))
            per_row = m.select(F.explode(F.array_distinct("m")).alias("term"), "m").select(
                "term", F.size(F.filter("m", lambda x: x == F.col("term"))).alias("n"))
        else:
            per_row = (self._join_matches(df, tokens, id_cols)
                       .groupBy(*id_cols, "term").agg(F.count(F.lit(1)).alias("n")))
        return per_row.groupBy("term").agg(F.sum("n").cast("long").alias("n_matches"),
                                           F.count(F.lit(1)).alias("n_messages"))

    def _join_score(self, df, tokens, out, id_cols):
        counts = (self._join_matches(df, tokens, id_cols)
                  .groupBy(*id_cols).pivot("class", S.CLASSES).count().na.fill(0))
        score = ((F.col("positive") - F.col("negative"))
                 * F.pow(F.lit(2.0), F.greatest(F.lit(-MAX_EXPONENT), F.least(F.lit(MAX_EXPONENT), F.col("increment") - F.col("decrement"))))
                 * F.pow(F.lit(-1.0), F.col("revert")) + F.lit(0.0))
        counts = counts.select(*id_cols, score.alias("__s"))
        joined = df.join(counts, list(id_cols), "left")
        has_tokens = F.coalesce(F.size(tokens) > 0, F.lit(False))
        value = F.when(has_tokens, F.coalesce(F.col("__s"), F.lit(0.0)))
        return joined.withColumn(out, value).drop("__s")
