"""The operators over whole tables: each function takes the session and the folder of the tables.

Vocabularies are read from the folder in ``TOKENIZER_DIR`` unless another is given.
"""

from __future__ import annotations

import hashlib
import logging
import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (byte_bpe, chat_format, exact_dedup, near_dedup, packing, passages,
                         pseudonyms, quality, simhash, unigram_counts, vector_search, whitening)

GOOD_QUALITY = 0.7

EXACT_DUPLICATES_SQL = r"""
WITH bare AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
  FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text) AS group_size,
       doc_id = first_value(doc_id) OVER w AS kept, sha256(text) AS text_sha256
FROM bare WINDOW w AS (PARTITION BY text ORDER BY chars DESC, doc_id)
"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 2048 tokens; a row and checksum per piece."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the multilingual vocabulary and decoded again, as digests."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    ranks_file = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks_file), ranks_file)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each, among texts that are equal without white space."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    digest = F.sha2(exact_dedup.without_space(F.col("text")), 256)
    return exact_dedup.duplicate_groups(docs.withColumn("text_sha256", digest), carry=("text_sha256",))


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under a unigram model over the multilingual vocabulary."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return unigram_counts.count_tokens(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def conversation_digests(turns: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Every conversation formatted for training, and what reading it back gives, as digests."""
    formatted = chat_format.format_conversations(turns, tokenizer_file or tokenizer_path("byte_bpe_50k.json"))

    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read_back(texts: pd.Series, loss_spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans in zip(texts, loss_spans, strict=True):
            turns_read = chat_format.read_turns(text)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns_read)
            loss = "".join(chat_format.unescape(text[span["start"]: span["end"]]) for span in spans)
            rows.append((len(turns_read), sha256(whole), len(loss), sha256(loss), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", read_back("text", "loss_spans").alias("read")).select("conv_id", "read.*")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and which one of each stays."""
    return near_dedup.near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents have in common with an earlier one."""
    return passages.repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def pseudonym_key() -> str:
    """The key in ``PSEUDONYM_KEY``; without one, a key that is public and protects nothing, with a warning."""
    if "PSEUDONYM_KEY" not in os.environ:
        logging.getLogger(__name__).warning("PSEUDONYM_KEY is not set: anyone can undo these pseudonyms")
    return os.environ.get("PSEUDONYM_KEY", "public")


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms, and how many were."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(), count_column="n_replaced")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training, to measure the classifier by: every fourth."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_model(spark: SparkSession, tables_dir: str) -> quality.Model:
    """A classifier learned from the quality labels that aren't held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return quality.fit(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels, "quality")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality; from 0.7 on it is predicted to be."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    likely_good = quality.scorer(spark, quality_model(spark, tables_dir))
    scored = docs.select("doc_id", likely_good("text").alias("score"))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the largest inner products for every 50th, in 1/256 steps per component."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(vector_search.usable(F.col("embedding")))
    vectors = rows.select("vec_id", steps.alias("vector"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, and the first document that it is linked to by close ones."""
    return simhash.similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def whitened_components(embeddings: DataFrame) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: a row per vector and component.

    ``embedding`` holds whole numbers. Components are numbered from 1; ``explained`` is their part of the
    whole variance, null if there is none. ``deviation`` is n² times the vector's squared distance from the
    mean, exact; null if it doesn't fit a long. ``identity_error`` tells how far the covariance of the result
    is from the identity. Vectors that are null or hold null or non-finite numbers take no part.
    """
    vectors = embeddings.where(vector_search.usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model).checkpoint()
    kept = model.values[: whitening.COMPONENTS]
    spread = whitening.covariance(found.select(F.col("whitened").alias("vector")), len(kept))[2]
    error = float(np.abs(spread - np.eye(len(kept))).max(initial=0))
    explained = F.array(*(F.lit(float(value / model.trace) if model.trace > 0 else None).cast("double") for value in kept))
    away = F.zip_with("vector", F.array(*(F.lit(float(total)) for total in model.sums)),
                      lambda x, total: (F.coalesce(x, F.lit(0.0)) * model.n - total).cast("decimal(19,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    return found.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened", F.get(explained, "place").alias("explained"),
        F.lit(error).alias("identity_error"))
