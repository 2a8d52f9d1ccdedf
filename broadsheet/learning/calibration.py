"""Calibration of scores into relevance probabilities with Platt scaling (Platt, 1999)."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.sources.commits import CommitStore
from broadsheet.staging import checkpoint_and_measure

_MAX_STEPS = 100
# Newton's method converges quadratically, so any steps after one this small are negligible.
_STEP_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Calibration:
    """Logistic model where the probability of relevance is ``1 / (1 + exp(-(intercept + slope * score)))``."""

    intercept: float
    slope: float

    @classmethod
    def fit(cls, scores: DataFrame, labels: DataFrame) -> "Calibration":
        """Minimize the log loss of the labelled hits plus an L2 penalty of half the squared coefficients.

        The intercept is also regularized, which Spark ML's logistic regression does not support. Each Newton step runs
        one aggregation, and a step that increases the loss is halved.
        """
        training_df = checkpoint_and_measure(
            scores.join(labels, ["query", "docid"]).selectExpr(
                "score AS x", "int(label >= 1) AS y"
            )
        ).table
        coefficients = np.zeros(2)
        loss, step = _newton_step(training_df, coefficients)
        for _ in range(_MAX_STEPS):
            if np.abs(step).max() < _STEP_TOLERANCE:
                return cls(*(coefficients - step).tolist())
            next_loss, next_step = _newton_step(training_df, coefficients - step)
            if next_loss <= loss * (1 + 1e-12):
                coefficients = coefficients - step
                loss = next_loss
                step = next_step
            else:
                step = step / 2
        raise ArithmeticError(f"the calibration did not converge in {_MAX_STEPS} steps")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Calibration":
        return cls(**CommitStore(spark, path).facts())

    def save(self, spark: SparkSession, path: str) -> None:
        with CommitStore(spark, path).commit() as commit:
            commit.facts = asdict(self)

    def probability(self, score_col: str = "score") -> Column:
        return 1 / (1 + F.exp(-(self.intercept + self.slope * F.col(score_col))))


def _newton_step(
    training_df: DataFrame, coefficients: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the regularized loss at ``coefficients`` and the Newton step to subtract from them."""
    intercept, slope = coefficients.tolist()
    predictions = training_df.selectExpr(
        "x", "y", f"{intercept!r}D + {slope!r}D * x AS z"
    ).selectExpr("*", "1 / (1 + exp(-z)) AS p")
    loss_sql = "greatest(z, 0) + log1p(exp(-abs(z))) - y * z"
    exprs = [
        loss_sql,
        "p - y",
        "(p - y) * x",
        "p * (1 - p)",
        "p * (1 - p) * x",
        "p * (1 - p) * x * x",
    ]
    loss, g0, g1, h00, h01, h11 = predictions.selectExpr(
        *(f"coalesce(sum({expr}), 0D)" for expr in exprs)
    ).collect()[0]
    return loss + coefficients @ coefficients / 2, np.linalg.solve(
        [[h00 + 1, h01], [h01, h11 + 1]], coefficients + [g0, g1]
    )
