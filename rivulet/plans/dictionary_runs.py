"""Runs over the dictionary files: loading, conflicts, rejects and usage against raw tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions import text as X
from rivulet.operators import dictionaries as D
from rivulet.plans.enrichment_runs import tokenize
from rivulet.plans.sql_common import LEMMA_PAIRS_CTE, LEXICON_PAIRS_CTE
from rivulet.plans.tables import Tables


def load_lemma_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """One lemma per inflected form."""
    return D.load_lemma_dictionary(Tables(spark, folder).lemma_lines)


def load_sentiment_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """One sentiment class per lexicon term."""
    return D.load_sentiment_lexicon(Tables(spark, folder).lexicon_lines)


def lemma_dictionary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Forms listed under more than one lemma, with the lemma chosen."""
    return D.lemma_conflicts(Tables(spark, folder).lemma_lines)


def lexicon_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Terms given more than one class, with the class chosen."""
    return D.lexicon_conflicts(Tables(spark, folder).lexicon_lines)


def dictionary_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary and lexicon lines that loading skips, with the reason."""
    t = Tables(spark, folder)
    return D.line_rejects(t.lemma_lines, t.lexicon_lines)


def lexicon_term_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Matches of every lexicon term over all raw tweets, terms without matches included.

    Matches are counted exactly as scoring counts them, by the model's lookup (or its join
    plan for oversized dictionaries), and pre-aggregated in every task before the shuffle.
    """
    t = Tables(spark, folder)
    hits = t.model().term_hits(tokenize(spark, folder), "tokens", ["partition", "offset"])
    lexicon = D.load_sentiment_lexicon(t.lexicon_lines)
    return (lexicon.join(hits, "term", "left")
            .select("term", "class", F.coalesce("n_matches", F.lit(0)).alias("n_matches"),
                    F.coalesce("n_messages", F.lit(0)).alias("n_messages")))


def unknown_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens that neither dictionary knows, with occurrences and messages.

    Tokens are counted first (a partial aggregation) and only the distinct survivors are
    anti-joined with the known words, so the join sees one row per distinct token.
    """
    t = Tables(spark, folder)
    lowered = tokenize(spark, folder).select(
        F.filter(X.lower_all(F.col("tokens")),
                 lambda w: ~w.rlike(r"^(http|#|@)") & w.rlike(r"\p{L}")).alias("w"))
    per_msg = lowered.select(F.explode(F.array_distinct("w")).alias("token"), "w").select(
        "token", F.size(F.filter("w", lambda x: x == F.col("token"))).alias("n"))
    counts = per_msg.groupBy("token").agg(F.sum("n").cast("long").alias("n_occurrences"),
                                          F.count(F.lit(1)).alias("n_messages"))
    lemmas = D.load_lemma_dictionary(t.lemma_lines)
    lexicon = D.load_sentiment_lexicon(t.lexicon_lines)
    known = (lemmas.select(F.col("form").alias("token"))
             .unionByName(lemmas.select(F.col("lemma").alias("token")))
             .unionByName(lexicon.where(~F.col("term").contains(" ")).select(F.col("term").alias("token"))))
    return counts.join(known, "token", "left_anti")


# -- the same results stated in SQL (DuckDB dialect, tables as views by name) ------------

LOAD_LEMMA_DICTIONARY_SQL = "WITH " + LEMMA_PAIRS_CTE + "SELECT form, lemma FROM lemmas"

LOAD_SENTIMENT_LEXICON_SQL = "WITH " + LEXICON_PAIRS_CTE + "SELECT term, class FROM lexicon"

LEMMA_DICTIONARY_CONFLICTS_SQL = "WITH " + LEMMA_PAIRS_CTE + """
SELECT form, list_sort(list(DISTINCT lemma)) AS lemmas, min(lemma) AS chosen
FROM lemma_pairs GROUP BY form HAVING count(DISTINCT lemma) >= 2
"""

LEXICON_CONFLICTS_SQL = "WITH " + LEXICON_PAIRS_CTE + """
SELECT term, list_sort(list(DISTINCT class)) AS classes, min(class) AS chosen
FROM lexicon_pairs GROUP BY term HAVING count(DISTINCT class) >= 2
"""

DICTIONARY_LINE_REJECTS_SQL = "WITH " + LEMMA_PAIRS_CTE + "," + LEXICON_PAIRS_CTE + """
SELECT 'lemma' AS file, line_no, value, CASE
  WHEN a = 0 THEN 'no_arrow' WHEN lemma = '' THEN 'empty_lemma' WHEN len(forms) = 0 THEN 'no_forms' END AS reason
FROM lp1 WHERE a = 0 OR lemma = '' OR len(forms) = 0
UNION ALL
SELECT 'lexicon', line_no, value, CASE
  WHEN n <> 2 THEN 'field_count' WHEN term = '' OR class = '' THEN 'empty_field' ELSE 'unknown_class' END
FROM xp1 WHERE n <> 2 OR term = '' OR class = ''
   OR class NOT IN ('positive', 'negative', 'increment', 'decrement', 'revert')
"""
