"""Convergence checks and retries for iterative estimators."""

from pyspark.ml import Estimator, Model
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame

# Multiplier applied to the estimator's maxIter on each attempt.
_ATTEMPTS = (1, 8, 64)


def fit_until_converged(estimator: Estimator, training_data: DataFrame) -> Model:
    """Fit a model, retrying with a higher ``maxIter`` if it is reached. Raise if none converges."""
    for multiplier in _ATTEMPTS:
        max_iter = multiplier * estimator.getMaxIter()
        model = estimator.fit(training_data, {estimator.maxIter: max_iter})
        summary = model.summary
        if (
            summary.numIter
            if isinstance(model, KMeansModel)
            else summary.totalIterations
        ) < max_iter:
            return model
    raise RuntimeError(
        f"{type(estimator).__name__} did not converge in {max_iter} iterations"
    )
