"""Linear and logistic regression, fitted from batch sums and applied as a column expression."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

from hazemill.errors import ConvergenceError
from hazemill.functions.numeric import double_sql
from hazemill.operators.moments import sum_over_batches
from hazemill.storage.files import Location
from hazemill.storage.scratch import checkpoint

# Ridge penalty with less weight than one training row. It keeps the solution finite and unique
# when features are collinear, all labels are identical or the training set is empty.
_RIDGE = 0.1
_MAX_PASSES = 30
_CONVERGENCE_TOLERANCE = 1e-4


def _newton_terms(weights: np.ndarray, logistic: bool, batch: np.ndarray) -> np.ndarray:
    """Return the Hessian of one batch's loss, with the negative gradient as an extra column."""
    labels, features = batch[:, 0], batch[:, 1:]
    fitted, curvature = features @ weights, 1.0
    if logistic:
        fitted = (1 + np.tanh(fitted / 2)) / 2
        curvature = fitted * (1 - fitted)
    return np.column_stack(
        [(features.T * curvature) @ features, features.T @ (labels - fitted)]
    )


@dataclasses.dataclass(frozen=True)
class LinearModel:
    """A model with an intercept and one weight per feature. Null features are treated as 0."""

    intercept: float
    weights: dict[str, float]
    logistic: bool = False

    @classmethod
    def fit(
        cls, df: DataFrame, label: str, features: Sequence[str], logistic: bool = False
    ) -> LinearModel:
        """Fit on all labelled rows using Newton's method. Linear regression takes one pass."""
        feature_exprs = (f"coalesce(double({name}), 0D) as {name}" for name in features)
        train_df = df.selectExpr(
            f"double({label}) as label", "1D as intercept", *feature_exprs
        )
        train_df = train_df.filter("label is not null")
        if logistic:
            train_df = checkpoint(train_df)
        n_weights = len(features) + 1
        weights = np.zeros(n_weights)
        for _ in range(_MAX_PASSES):
            batch_fn = partial(_newton_terms, weights, logistic)
            sums = sum_over_batches(train_df, batch_fn, (n_weights, n_weights + 1))
            hessian = sums[:, :-1] + _RIDGE * np.eye(n_weights)
            neg_gradient = sums[:, -1] - _RIDGE * weights
            step = np.linalg.solve(hessian, neg_gradient)
            weights = weights + step
            if not logistic or np.abs(step).max() < _CONVERGENCE_TOLERANCE:
                return cls(
                    float(weights[0]),
                    dict(zip(features, weights[1:].tolist())),
                    logistic,
                )
        raise ConvergenceError(
            f"the model of {label} still moves after {_MAX_PASSES} passes"
        )

    def predict(self) -> Column:
        """Return a column with the predicted value, or the probability for a logistic model."""
        terms = (
            f"{double_sql(w)} * coalesce(double({name}), 0D)"
            for name, w in self.weights.items()
        )
        raw_prediction = expr(" + ".join((double_sql(self.intercept), *terms)))
        return 1 / (1 + exp(-raw_prediction)) if self.logistic else raw_prediction

    def save(self, folder: Location) -> None:
        (folder / "weights.json").write_json(dataclasses.asdict(self))

    @classmethod
    def load(cls, folder: Location) -> LinearModel:
        return cls(**(folder / "weights.json").require_json())
