"""Model-input encoding as saveable ML pipeline stages.

``ChurnFeatures`` derives the featured columns from raw rows.  The encoder is a
pipeline of its own: missing texts get a name, a ``StringIndexerModel`` turns
the 15 categorical inputs into their dictionary codes, and ``InputArray``
collects all 30 inputs into one ``array<double>`` column.  A fitted
``PipelineModel`` holding these stages saves and loads with the boosted trees
and scores raw 21-column rows in any later job.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import schema as S
from churnwise.operators.dictionary import MISSING_TEXT, category_dictionary
from churnwise.operators.features import add_features

TEXTS = {c: f"{c}_text" for c in S.CATEGORICAL_INPUTS}
CODES = {c: f"{c}_code" for c in S.CATEGORICAL_INPUTS}


class ChurnFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Raw subscriber columns -> the featured table (pass-through columns kept)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_features(dataset)


class CategoryTexts(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds each categorical input as text, NULL as 'nan'."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({t: F.coalesce(F.col(c), F.lit(MISSING_TEXT)) for c, t in TEXTS.items()})


class InputArray(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Collects codes and numbers into ``outputCol`` (array<double>, training order) and
    drops the helper columns.  Numbers pass unchanged, NULL and NaN included."""

    outputCol = Param(Params._dummy(), "outputCol", "output column", typeConverter=TypeConverters.toString)

    def __init__(self, outputCol: str = "inputs"):
        super().__init__()
        self._setDefault(outputCol="inputs")
        self._set(outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs = F.array(*[F.col(CODES.get(c, c)).cast("double") for c in S.MODEL_INPUTS])
        return dataset.withColumn(self.getOrDefault(self.outputCol), inputs).drop(*TEXTS.values(), *CODES.values())


def category_indexer(dictionary: DataFrame) -> StringIndexerModel:
    """The codes of a dictionary table as a lookup stage.  An unseen value gets
    the column's size, one past its last code."""
    sorted_values = {
        r["column"]: [v["value"] for v in r["values"]]
        for r in dictionary.groupBy("column").agg(
            F.sort_array(F.collect_list(F.struct("code", "value"))).alias("values")
        ).toLocalIterator()
    }
    return StringIndexerModel.from_arrays_of_labels(
        [sorted_values.get(c, []) for c in S.CATEGORICAL_INPUTS],
        inputCols=list(TEXTS.values()), outputCols=list(CODES.values()), handleInvalid="keep",
    )


def fit_category_encoder(rows: DataFrame) -> PipelineModel:
    """The encoder with codes fitted on all given rows."""
    return PipelineModel(stages=[CategoryTexts(), category_indexer(category_dictionary(rows)), InputArray()])
