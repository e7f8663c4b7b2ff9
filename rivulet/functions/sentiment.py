"""Sentiment labels and their integer encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"

#: Sentiment classes a lexicon term may have.
CLASSES = ["positive", "negative", "increment", "decrement", "revert"]


def label(score: Column, tie: str = POSITIVE) -> Column:
    """'positive' above zero, 'negative' below, ``tie`` at zero, null when unscored."""
    return (
        F.when(score > 0, F.lit(POSITIVE))
        .when(score < 0, F.lit(NEGATIVE))
        .when(score == 0, F.lit(tie))
    )


def labels(label_col: Column) -> Column:
    """The label list a detector emits: ``[label]``, or ``[]`` without a label."""
    return F.when(label_col.isNull(), F.array().cast("array<string>")).otherwise(
        F.array(label_col)
    )


def sentiment_to_int(labels_col: Column) -> Column:
    """Exactly ``['positive']`` is 1, exactly ``['negative']`` is -1, anything else 0."""
    return (
        F.when(labels_col == F.array(F.lit(POSITIVE)), F.lit(1))
        .when(labels_col == F.array(F.lit(NEGATIVE)), F.lit(-1))
        .otherwise(F.lit(0))
        .cast("int")
    )
