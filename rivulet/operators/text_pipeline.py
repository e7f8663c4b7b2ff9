"""The text chain as stages of Spark ML: document, sentences, tokens, lemmas and sentiment.

:func:`text_pipeline` gives a ``Pipeline`` that is fitted from both dictionaries. The fitted chain can be
saved, loaded where the dictionaries are not at hand, and combined with other fitted stages in one
``PipelineModel``. The dictionary stages carry their entries with them as a table.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable,
                             MLReader, MLWritable, MLWriter)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions import sentiment as S
from rivulet.functions import text as X
from rivulet.operators.dictionaries import load_lemma_dictionary, load_sentiment_lexicon
from rivulet.operators.text_model import SentimentModel


class _Stage(HasInputCol, HasOutputCol):
    """A stage that computes one column from another."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _column(self, given: Column) -> Column:
        raise NotImplementedError

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), self._column(F.col(self.getInputCol())))


class DocumentAssembler(_Stage, Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """The whole text is one document."""

    def _column(self, given: Column) -> Column:
        return X.assemble_document(given)


class SentenceSplitter(_Stage, Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A document's sentences."""

    def _column(self, given: Column) -> Column:
        return X.split_sentences(given)


class Tokenizer(_Stage, Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """The tokens of all sentences."""

    def _column(self, given: Column) -> Column:
        return X.tokenize(given)


class _TableWriter(MLWriter):
    def __init__(self, stage: _TableModel):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        self.stage.entries.write.parquet(f"{path}/entries")


class _TableReader(MLReader):
    def __init__(self, kind: type[_TableModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> _TableModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = self.kind()
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        stage.entries = self.sparkSession.read.parquet(f"{path}/entries")
        return stage


class _TableModel(_Stage, Model, MLReadable, MLWritable):
    """A fitted stage that looks things up in ``entries``, its dictionary."""

    entries: DataFrame
    _lookups: SentimentModel | None = None

    def write(self) -> MLWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _TableReader(cls)

    def _model(self) -> SentimentModel:
        """The entries as lookups, shipped to the executors once."""
        if self._lookups is None:
            spark = self.entries.sparkSession
            tables = {"lemmas": spark.createDataFrame([], "form string, lemma string"), "lexicon": spark.createDataFrame([], "term string, class string")}
            self._lookups = SentimentModel(spark, **tables | {self.dictionary: self.entries})
        return self._lookups


class LemmatizerModel(_TableModel):
    """The lemma of each token, in lower case."""

    dictionary = "lemmas"

    def _column(self, given: Column) -> Column:
        return self._model().lemmas_col(given)


class _HasTie(Params):
    tie: Param[str] = Param(Params._dummy(), "tie", "label of a zero score: positive or neutral", TypeConverters.toString)

    def setTie(self, value: str):
        return self._set(tie=value)


class SentimentDetectorModel(_TableModel, _HasTie):
    """The sentiment of a document's lemmas: -1, 0 or 1, never null."""

    dictionary = "lexicon"

    def _column(self, given: Column) -> Column:
        return S.sentiment_to_int(S.labels(S.label(self._model().score_col(given), self.getOrDefault("tie"))))


class Lemmatizer(_Stage, Estimator):
    """Fits a :class:`LemmatizerModel` from the text lines of a lemma dictionary (``line_no, value``)."""

    def setDictionary(self, lines: DataFrame) -> Lemmatizer:
        self.lines = lines
        return self

    def _fit(self, dataset: DataFrame) -> LemmatizerModel:
        model = LemmatizerModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol())
        model.entries = load_lemma_dictionary(self.lines).select("form", "lemma")
        return model


class SentimentDetector(_Stage, Estimator, _HasTie):
    """Fits a :class:`SentimentDetectorModel` from the text lines of a sentiment lexicon (``line_no, value``)."""

    def setDictionary(self, lines: DataFrame) -> SentimentDetector:
        self.lines = lines
        return self

    def _fit(self, dataset: DataFrame) -> SentimentDetectorModel:
        model = SentimentDetectorModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol()).setTie(self.getOrDefault("tie"))
        model.entries = load_sentiment_lexicon(self.lines).select("term", "class")
        return model


def text_pipeline(lemma_lines: DataFrame, lexicon_lines: DataFrame, tie: str = S.POSITIVE, text: str = "text",
                  out: str = "sentimentScore") -> Pipeline:
    """The whole chain from a text column to its sentiment; the steps between are columns too."""
    return Pipeline(stages=[
        DocumentAssembler(inputCol=text, outputCol="document"),
        SentenceSplitter(inputCol="document", outputCol="sentence"),
        Tokenizer(inputCol="sentence", outputCol="token"),
        Lemmatizer(inputCol="token", outputCol="lemma").setDictionary(lemma_lines),
        SentimentDetector(inputCol="lemma", outputCol=out).setTie(tie).setDictionary(lexicon_lines)])
