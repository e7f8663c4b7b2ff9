"""Named tables in one folder (``<folder>/<name>.parquet``) and a model fitted on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.functions.sentiment import POSITIVE
from rivulet.operators.text_model import SentimentModel

_MODELS: dict = {}


class Tables:
    """Access to the tweet tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def raw_records(self) -> DataFrame:
        return self.read("raw_records")

    @property
    def processed_records(self) -> DataFrame:
        return self.read("processed_records")

    @property
    def stored_tweets(self) -> DataFrame:
        return self.read("stored_tweets")

    @property
    def tweet_lines(self) -> DataFrame:
        return self.read("tweet_lines")

    @property
    def lemma_lines(self) -> DataFrame:
        return self.read("lemma_lines")

    @property
    def lexicon_lines(self) -> DataFrame:
        return self.read("lexicon_lines")

    def model(self, tie: str = POSITIVE) -> SentimentModel:
        """The sentiment model of this folder's dictionaries, fitted once per session."""
        key = (self.spark.sparkContext.applicationId, self.folder, tie)
        model = _MODELS.get(key)
        if model is None:
            model = SentimentModel.from_lines(self.spark, self.lemma_lines, self.lexicon_lines, tie=tie)
            _MODELS[key] = model
        return model
