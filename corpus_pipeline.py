"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and the folder of the tables. All but
the last return the columns that they got, ``doc_id`` and ``text`` and any others. Ids may repeat or be missing. A null
text counts as an empty one; of all empty texts one stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import exact_dedup, near_dedup, packing, pseudonyms, quality, runs
from rivulet.llm.bitmap import without_ids
from rivulet.plans.workspace import materialize


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    likely_good = quality.scorer(spark, runs.quality_model(spark, sf_dir))
    return docs.where(likely_good("text") >= runs.GOOD_QUALITY)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``row_key, text, document``: a unique key for each row, written so that it stays the same.

    Ids may repeat or be missing, such as when a file was loaded twice. All columns are in ``document``,
    so that they may have any names.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    keyed = docs.select(F.monotonically_increasing_id().alias("row_key"), whole.alias("document"))
    return materialize(keyed, docs.sparkSession, "keyed").select("row_key", "document.text", "document")


def stay_once(keyed: DataFrame, judged: DataFrame) -> DataFrame:
    """The documents of ``keyed`` that ``judged`` (``doc_id``, which holds the row's key, and ``kept``) keeps."""
    return without_ids(keyed.drop("text"), judged.where("not kept").select("doc_id").checkpoint(), "row_key").select("document.*")


def exact_copies_dropped(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    keyed = with_row_key(docs)
    return stay_once(keyed, exact_dedup.duplicate_groups(keyed, "row_key"))


def near_copies_dropped(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    keyed = with_row_key(docs)
    return stay_once(keyed, near_dedup.near_duplicates(keyed, "row_key"))


def private_data_replaced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data; lengths stay as they are."""
    return pseudonyms.pseudonymise(docs, runs.pseudonym_key())


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of packed sequences, with their token ids."""
    return packing.pack_documents(docs, runs.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", good_quality),
    ("exact_dedup", exact_copies_dropped),
    ("near_dedup", near_copies_dropped),
    ("pseudonyms", private_data_replaced),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written to the shared folder and read again."""
    return reduce(lambda docs, stage: materialize(stage[1](spark, docs, sf_dir), spark, stage[0]), STAGES,
                  spark.read.parquet(f"{sf_dir}/documents.parquet"))
