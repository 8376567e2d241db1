"""Linear models over named feature columns: fitted by Spark ML, saved as JSON, applied as SQL."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession

from frostline import storage
from frostline.frames import create_small_df

# Weights are rounded to this many decimals, so that they do not depend on floating-point summation order.
_DECIMALS = 6

# Iteratively reweighted least squares takes about ten iterations. A fit that reaches this limit will not converge.
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @property
    def score(self) -> str:
        """SQL expression for the intercept plus the weighted sum of the features."""
        return (
            "("
            + " + ".join(
                [
                    f"{self.intercept}D",
                    *(f"{w}D * {name}" for name, w in self.weights.items()),
                ]
            )
            + ")"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(**storage.read_json(spark, path))


def fit_least_squares(
    training_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit a linear regression of the SQL expression ``label`` in one pass. On empty input the model scores zero."""
    return _fit_glm(
        training_df, features, label, "gaussian", neutral_labels=(-1.0, 1.0)
    )


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[str], label: str
) -> LinearModel:
    """Fit the log-odds of a boolean ``label``. On empty input the model scores zero, a probability of 0.5."""
    return _fit_glm(training_df, features, label, "binomial", neutral_labels=(0.0, 1.0))


def _fit_glm(
    training_df: DataFrame,
    features: Sequence[str],
    label: str,
    family: str,
    neutral_labels: Sequence[float],
) -> LinearModel:
    labelled_df = training_df.selectExpr(
        *(f"double({name}) AS {name}" for name in features), f"double({label}) AS label"
    )
    # Two synthetic rows with zero features and opposite labels keep the fit defined on empty or single-class data.
    prior = create_small_df(
        labelled_df.sparkSession,
        ([0.0] * len(features) + [y] for y in neutral_labels),
        labelled_df.schema,
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        labelled_df.union(prior)
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=1e-3, tol=1e-3, maxIter=MAX_ITERATIONS
    ).fit(vectors)
    if model.summary.numIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The fit of {label} did not converge in {MAX_ITERATIONS} steps"
        )
    weights = {
        name: round(float(weight), _DECIMALS)
        for name, weight in zip(features, model.coefficients.toArray())
    }
    return LinearModel(round(model.intercept, _DECIMALS), weights)
