"""Sentences that don't end at abbreviations, which are learned from the texts themselves.

A word is an abbreviation if it nearly always ends with a period, is short, and has periods inside: the
log-likelihood test of Kiss and Strunk (Unsupervised Multilingual Sentence Boundary Detection, 2006).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.text import split_sentences

#: Letters, or groups of letters joined by single periods, with or without a period at the end.
WORD = r"^\p{L}+(?:\.\p{L}+)*\.?\z"
SPACE = r"[ \t\r\n]+"

#: The part of uses with a final period that is expected of an abbreviation, and the least score of one.
WITH_PERIOD, LEAST_SCORE = 0.99, 0.3

#: Stands behind a period that ends no sentence while a text is cut: a code point that texts never hold.
HELD = "\ufdd0"


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w.rlike(WORD))


def learned_abbreviations(docs: DataFrame) -> DataFrame:
    """``word`` of each abbreviation in ``text``: lower case, without the final period."""
    uses = docs.select(F.explode(words_of(F.col("text"))).alias("use")).select(
        F.lower(F.regexp_replace("use", r"\.\z", "")).alias("word"), F.col("use").endswith(".").cast("int").alias("period"))
    counts = uses.groupBy("word").agg(F.sum("period").alias("f"), F.sum(1 - F.col("period")).alias("g")).checkpoint()
    total = counts.agg(F.sum("f").alias("f"), F.sum("g").alias("g")).first()
    if not total.f:
        return counts.select("word").limit(0)
    share = total.f / (total.f + total.g)
    letters = F.char_length(F.replace("word", F.lit("."), F.lit("")))
    inner = F.char_length("word") - letters
    # If every word ends with a period, those that do aren't special.
    unlikely = F.lit(0.0) if share == 1 else F.col("g") * F.log(F.lit((1 - WITH_PERIOD) / (1 - share)))
    score = (2 * (F.col("f") * F.log(F.lit(WITH_PERIOD / share)) + unlikely) * F.exp(-letters) * (inner + 1)
             * F.pow(letters.cast("double"), -F.col("g")))
    return counts.where(score >= LEAST_SCORE).select("word")


def abbreviation_aware_sentences(docs: DataFrame) -> DataFrame:
    """``_id, sentences`` for each row of ``_id, text``; ids are unique. Null text gives null.

    The period of an abbreviation stays, and ends no sentence, when more text follows on its line.
    """
    known = learned_abbreviations(docs)
    ending = F.filter(words_of(F.col("text")), lambda w: w.endswith("."))
    shortened = (docs.select("_id", F.explode(F.array_distinct(F.transform(ending, lambda w: F.lower(F.regexp_replace(w, r"\.\z", ""))))).alias("word"))
                 .join(known, "word").groupBy("_id").agg(F.collect_list("word").alias("held")))
    # Words hold letters and periods only.
    alternatives = F.array_join(F.transform("held", lambda w: F.replace(w, F.lit("."), F.lit(r"\."))), "|")
    pattern = F.concat(F.lit(r"(?iu)(?<![^ \t\r\n])("), alternatives, F.lit(r")\.(?=[ \t]+[^ \t\r\n])"))
    marked = F.coalesce(F.regexp_replace("text", pattern, F.lit(f"$1.{HELD}")), F.col("text"))
    return docs.select("_id", "text").join(shortened, "_id", "left").select("_id", F.transform(
        split_sentences(marked), lambda s: F.replace(s, F.lit(HELD), F.lit(""))).alias("sentences"))
