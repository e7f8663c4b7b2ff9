"""Loading the lemma dictionary and the sentiment lexicon from their text lines.

Both take a DataFrame of ``(line_no, value)`` text lines, as :func:`rivulet.sources.files.read_lines`
gives them, and return one row per key. Loading is a Spark job, so a dictionary of any size
loads; line order has no effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.sentiment import CLASSES
from rivulet.functions.text import trim_edges

#: Separator between a lemma and its forms, and between forms.
LEMMA_ARROW = "->"
FORM_SEPARATOR = "\t"

#: Separator between a lexicon term and its class.
LEXICON_SEPARATOR = ","


def _clean(c: Column) -> Column:
    return F.lower(trim_edges(c))


def _lemma_parts(lines: DataFrame) -> DataFrame:
    arrow = F.instr(F.col("value"), LEMMA_ARROW)
    has_arrow = F.coalesce(arrow > 0, F.lit(False))
    lemma = _clean(F.when(has_arrow, F.substring(F.col("value"), F.lit(1), arrow - 1)))
    rest = F.when(has_arrow, F.expr("substring(value, instr(value, '->') + 2)"))
    forms = F.filter(
        F.transform(F.split(rest, FORM_SEPARATOR, -1), _clean), lambda f: F.length(f) > 0
    )
    return lines.select("line_no", "value", has_arrow.alias("has_arrow"),
                        lemma.alias("lemma"), forms.alias("forms"))


def lemma_line_reason() -> Column:
    """Why a parsed lemma line is skipped: 'no_arrow', 'empty_lemma' or 'no_forms'."""
    return (
        F.when(~F.col("has_arrow"), F.lit("no_arrow"))
        .when(F.length("lemma") == 0, F.lit("empty_lemma"))
        .when(F.size("forms") == 0, F.lit("no_forms"))
    )


def lemma_pairs(lines: DataFrame) -> DataFrame:
    """Every valid ``(form, lemma)`` pair, before conflicts are resolved."""
    parts = _lemma_parts(lines).where(lemma_line_reason().isNull())
    return parts.select(F.explode("forms").alias("form"), "lemma")


def load_lemma_dictionary(lines: DataFrame) -> DataFrame:
    """One ``(form, lemma)`` row per inflected form.

    A line reads ``lemma -> form<TAB>form``, split at its first arrow; lemma and forms are
    trimmed and lower-cased, and empty forms dropped. Lines without an arrow, with an empty
    lemma or with no form are skipped. A form under several lemmas takes the smallest.
    """
    return lemma_pairs(lines).groupBy("form").agg(F.min("lemma").alias("lemma"))


def lemma_conflicts(lines: DataFrame) -> DataFrame:
    """Forms listed under at least two distinct lemmas, with the lemma loading chooses."""
    return (
        lemma_pairs(lines)
        .groupBy("form")
        .agg(F.array_sort(F.collect_set("lemma")).alias("lemmas"))
        .where(F.size("lemmas") >= 2)
        .select("form", "lemmas", F.col("lemmas")[0].alias("chosen"))
    )


def _lexicon_parts(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("value"), LEXICON_SEPARATOR, -1)
    term = F.regexp_replace(_clean(fields[0]), r"\s+", " ")
    cls = _clean(F.get(fields, 1))
    return lines.select(
        "line_no", "value", F.size(fields).alias("n_fields"),
        term.alias("term"), cls.alias("class"),
    )


def lexicon_line_reason() -> Column:
    """Why a parsed lexicon line is skipped: 'field_count', 'empty_field' or 'unknown_class'."""
    return (
        F.when(F.coalesce(F.col("n_fields") != 2, F.lit(True)), F.lit("field_count"))
        .when((F.length("term") == 0) | (F.length("class") == 0), F.lit("empty_field"))
        .when(~F.col("class").isin(*CLASSES), F.lit("unknown_class"))
    )


def lexicon_pairs(lines: DataFrame) -> DataFrame:
    """Every valid ``(term, class)`` pair, before conflicts are resolved."""
    return _lexicon_parts(lines).where(lexicon_line_reason().isNull()).select("term", "class")


def load_sentiment_lexicon(lines: DataFrame) -> DataFrame:
    """One ``(term, class)`` row per term.

    A valid line holds exactly one comma; term and class are trimmed and lower-cased, runs
    of white space inside the term become one space, and the class must be a known one.
    A term with several classes takes the smallest (negative beats positive).
    """
    return lexicon_pairs(lines).groupBy("term").agg(F.min("class").alias("class"))


def lexicon_conflicts(lines: DataFrame) -> DataFrame:
    """Terms given at least two distinct classes, with the class loading chooses."""
    return (
        lexicon_pairs(lines)
        .groupBy("term")
        .agg(F.array_sort(F.collect_set("class")).alias("classes"))
        .where(F.size("classes") >= 2)
        .select("term", "classes", F.col("classes")[0].alias("chosen"))
    )


def line_rejects(lemma_lines: DataFrame, lexicon_lines: DataFrame) -> DataFrame:
    """Every dictionary or lexicon line that loading skips, with its file and reason."""
    lemma = _lemma_parts(lemma_lines).select(
        F.lit("lemma").alias("file"), "line_no", "value", lemma_line_reason().alias("reason"))
    lexicon = _lexicon_parts(lexicon_lines).select(
        F.lit("lexicon").alias("file"), "line_no", "value", lexicon_line_reason().alias("reason"))
    return lemma.unionByName(lexicon).where(F.col("reason").isNotNull())
