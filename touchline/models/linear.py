"""Generalised linear models that are fitted, saved and then reloaded for scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from touchline.functions.numbers import zero_if_null
from touchline.session import checkpointed


@dataclass(frozen=True)
class LinearModel:
    """A model that predicts `label` from numeric `features`. Null features are treated as 0.

    `family` is `gaussian` for continuous labels, `binomial` for binary or `poisson` for counts.
    """

    family: str
    label: Column
    features: Sequence[Column]
    penalty: float = 1e-3

    def fit(self, examples: DataFrame, folder: str) -> None:
        """Fit the model and save it to `folder`, which must not exist yet."""
        # Two all-zero examples, labelled 0 and 1, act as a weak prior. They keep the fit defined
        # early in a season, when there are no examples or all have the same label.
        zeros = array_to_vector(lit([0.0] * len(self.features)))
        prior = examples.sparkSession.range(2, numPartitions=1).select(
            zeros, col("id") * 1.0
        )
        train_df = examples.select(
            self._vector(), self.label.cast("double").alias("label")
        )
        options = {"regParam": self.penalty, "tol": 1e-3, "maxIter": 25}
        if self.family == "binomial":
            estimator = LogisticRegression(**options)
        else:
            estimator = GeneralizedLinearRegression(family=self.family, **options)
        estimator.fit(train_df.union(prior)).save(folder)

    def score(self, examples: DataFrame, folder: str, output_col: str) -> DataFrame:
        """Load the model from `folder` and add the label's expected value as `output_col`."""
        if self.family == "binomial":
            model = LogisticRegressionModel.load(folder)
            prediction = vector_to_array(col("probability"))[1]
        else:
            model = GeneralizedLinearRegressionModel.load(folder)
            prediction = col("prediction")
        scored = model.transform(examples.withColumn("features", self._vector()))
        return scored.select(*examples.columns, prediction.alias(output_col))

    def hold_out(
        self, examples: DataFrame, folder: str, holdout_from: int, output_col: str
    ) -> DataFrame:
        """Fit on the examples before gameweek `holdout_from` and score those from it onwards."""
        examples = checkpointed(examples)
        self.fit(examples.where(col("event") < holdout_from), folder)
        return self.score(
            examples.where(col("event") >= holdout_from), folder, output_col
        )

    def _vector(self) -> Column:
        values = [zero_if_null(feature.cast("double")) for feature in self.features]
        return array_to_vector(array(*values)).alias("features")
