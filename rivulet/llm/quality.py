"""A quality classifier on subword embeddings: hashed word and character n-gram vectors.

A text is the average of the vectors of its words and of all runs of three and four bytes, white
space and punctuation included. A softmax over the average gives the class. Vectors and output
weights are learned together by stochastic gradient descent. For two classes the score depends
only on each vector's projection on the difference of the output weights, so scoring needs one
number per vector, and whole texts are scored at the speed of a table lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import words
from rivulet.llm.unigram_counts import slices

BUCKETS = 1 << 17
DIMENSIONS = 8
EPOCHS = 6
MAX_EXAMPLES = 2_000
SLICE_CHARS = 1_000_000
GRAMS = (3, 4)


class Model(NamedTuple):
    """``weights``: each vector's part in the log-odds of label 1; ``bias`` is added to their average."""

    weights: np.ndarray
    bias: float


def features(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the features of every text, and their number in each text, for one kind after another."""
    hashes, n_words = words.word_hashes(texts)
    yield (hashes >> np.uint64(20)).astype(np.int64) % BUCKETS, n_words
    encoded = [text.encode("utf-8", "replace") for text in texts]
    gap = max(GRAMS) - 1
    data = np.frombuffer(bytes(gap).join(encoded) + bytes(gap), np.uint8).astype(np.uint32)
    sizes = np.array([len(e) for e in encoded], np.int64)
    starts = np.cumsum(sizes + gap) - sizes - gap
    for n in GRAMS:
        value = np.full(len(data) - n + 1, n, np.uint32)
        for k in range(n):
            value ^= data[k: k + len(value)]
            value *= np.uint32(0x01000193)
        value ^= value >> np.uint32(15)
        value *= np.uint32(0x85EBCA6B)
        value >>= np.uint32(33 - BUCKETS.bit_length())
        counts = np.maximum(sizes - n + 1, 0)
        inside = np.zeros(len(value) + 1, np.int8)
        held = counts > 0
        inside[starts[held]] += 1
        inside[(starts + counts)[held]] -= 1
        yield value[np.cumsum(inside[:-1], dtype=np.int8).view(bool)], counts


def train(texts: list[str], labels: list[int], seed: int = 1, epochs: int = EPOCHS, rate: float = 0.5) -> Model:
    """Learn the vectors and the output weights from labelled texts (labels 0 and 1)."""
    examples = []
    for text, label in zip(texts, labels, strict=True):
        distinct, times = np.unique(np.concatenate([buckets for buckets, _ in features([text])]), return_counts=True)
        if len(distinct):
            examples.append((distinct, (times / times.sum()).astype(np.float32), int(label)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            distinct, share, label = examples[i]
            mean = share @ vectors[distinct]
            logits = output @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            step = np.float32(rate * (1 - done / steps))
            back = error @ output
            output -= step * np.outer(error, mean)
            bias -= step * 0.1 * error
            # Vectors of rare buckets move by their share in the text; the factor makes up for its smallness.
            vectors[distinct] -= step * 50 * share[:, None] * back
            done += 1
    return Model(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))


def score(texts: list[str], model: Model) -> np.ndarray:
    """The probability of label 1 for each text; an empty one gets that of the bias alone."""
    total, number = np.zeros(len(texts)), np.zeros(len(texts))
    for buckets, counts in features(texts):
        sums = np.concatenate([[0.0], np.cumsum(model.weights[buckets], dtype=np.float64)])
        ends = np.cumsum(counts)
        total += sums[ends] - sums[ends - counts]
        number += counts
    return 1 / (1 + np.exp(-(model.bias + total / np.maximum(number, 1))))


def fit(docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int = MAX_EXAMPLES) -> Model:
    """Learn from at most ``max_examples`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id`` and the label, 0 or 1; rows without
    an id or a label are ignored, and a null text is empty. The sample's size doesn't grow with
    the tables, so one task can hold it. Without any example the model scores every text 0.5.
    """
    known = labels.select("doc_id", F.col(label_column).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_examples)
    examples = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        if rows:
            model = train([text for _, text, _ in rows], [label for *_, label in rows])
            yield pa.record_batch([pa.array([model.weights.astype(np.float32).tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    learned = examples.select("doc_id", "text", "label").repartition(1).mapInArrow(learn, "weights binary, bias double").first()
    if learned is None:
        return Model(np.zeros(BUCKETS, np.float32), 0.0)
    return Model(np.frombuffer(learned.weights, np.float32), learned.bias)


def scorer(spark: SparkSession, model: Model) -> Callable[[Column | str], Column]:
    """A column function: the probability that a whole text has label 1.

    A null or empty text gets the score of the bias alone.
    """
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        found = [score(part, Model(*shared.value)) for part in slices([text or "" for text in texts], SLICE_CHARS)]
        return pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return scores
