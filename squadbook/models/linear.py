"""Linear models fitted with MLlib and applied as native column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadbook.functions.scoring import coalesce_zero


@dataclass(frozen=True)
class LinearModel:
    """Coefficients by column name, with the intercept and the range of the training labels.

    The defaults represent a model fitted on an empty dataset.
    """

    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = 0.0
    lowest: float = 0.0
    highest: float = 0.0

    def prediction(self) -> Column:
        """Return the regression prediction, clipped to the label range to handle outliers."""
        return F.greatest(
            F.lit(self.lowest), F.least(F.lit(self.highest), self._weighted_sum())
        )

    def probability(self) -> Column:
        """Return the predicted probability of a logistic model."""
        return 1 / (1 + F.exp(-self._weighted_sum()))

    def _weighted_sum(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, start=F.lit(self.intercept))


def to_numeric_features(features: Mapping[str, Column]) -> dict[str, Column]:
    """Cast feature columns to double and fill nulls with 0."""
    return {
        name: coalesce_zero(value.cast("double")) for name, value in features.items()
    }


def fit_ridge(
    df: DataFrame, features: Sequence[str], label: str, reg_param: float
) -> LinearModel:
    """Fit least squares with L2 penalty ``reg_param`` in a single pass over ``df``."""
    estimator = LinearRegression(labelCol=label, regParam=reg_param, solver="normal")
    return _fit(estimator, df, features)


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, weight: str
) -> LinearModel:
    """Fit a logistic regression on a 0/1 ``label``, with sample counts in the ``weight`` column."""
    estimator = LogisticRegression(
        labelCol=label,
        weightCol=weight,
        family="binomial",
        regParam=1e-4,
        tol=1e-4,
        maxIter=50,
    )
    return _fit(estimator, df, features)


def _fit(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    features: Sequence[str],
) -> LinearModel:
    label = F.col(estimator.getLabelCol()).cast("double")
    min_label, max_label = df.agg(F.min(label), F.max(label)).first()
    if min_label is None:
        return LinearModel()
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    model = estimator.fit(assembled_df)
    weights = dict(zip(features, model.coefficients.toArray().tolist(), strict=True))
    return LinearModel(weights, model.intercept, min_label, max_label)
