"""Generalised linear models: fitted by MLlib, stored as JSON, applied as column expressions."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorebook.sinks import files
from scorebook.workspace import materialize_and_measure

Features = Mapping[str, Column]

# Keeps probabilities strictly between 0 and 1 in double precision.
_LOG_ODDS_LIMIT = 30.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per named feature. The default, empty model always scores 0."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def score(self, features: Features) -> Column:
        """Return the intercept plus the weighted sum of the features, which must not be null."""
        terms = (features[name] * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self, features: Features) -> Column:
        """Convert the score from log-odds to a probability."""
        limit = F.lit(_LOG_ODDS_LIMIT)
        return 1 / (
            1 + F.exp(-F.greatest(-limit, F.least(self.score(features), limit)))
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model as a new version in ``model_dir``."""
        files.create_version(spark, model_dir, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearModel":
        """Load the latest model version from ``model_dir``."""
        return cls(**files.read_latest_version(spark, model_dir))


def fit(
    examples: DataFrame,
    features: Features,
    label: Column,
    family: str,
    penalty: float = 1e-6,
) -> LinearModel:
    """Fit a ``binomial`` or ``gaussian`` model with a ridge ``penalty``.

    Examples are first grouped by feature values, with the mean as the label and the count as the
    weight. Game states repeat, so the solver iterates over a table that barely grows with the
    history. The solver is initialised from those means; heavily weighted labels of 0 and 1 could
    make it diverge. Returns an empty model if there are no examples.
    """
    feature_cols = [
        feature.cast("double").alias(name) for name, feature in features.items()
    ]
    aggregated = examples.groupBy(*feature_cols).agg(
        F.avg(label.cast("double")).alias("label"), F.count("*").alias("count")
    )
    train_df, row_count = materialize_and_measure(aggregated, F.count("*"))
    if not row_count:
        return LinearModel()
    estimator = GeneralizedLinearRegression(
        family=family, regParam=penalty, weightCol="count", tol=1e-4
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.array(*features)))
    )
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.tolist()))
    )
