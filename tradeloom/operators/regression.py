"""Linear and logistic regression over a few features and any number of rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from tradeloom.functions.expressions import integer_sum
from tradeloom.operators.frames import aggregate
from tradeloom.sources.workspace import checkpoint_frame

INTERCEPT = "intercept"

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    coefficients: dict[str, float | None]
    examples: int
    r_squared: float | None


@dataclass(frozen=True)
class LogisticFit:
    coefficients: dict[str, float | None]
    examples: int
    positives: int


def fit_least_squares(
    training_df: DataFrame, features: Sequence[str], target: str
) -> LinearFit:
    """Fit ordinary least squares with an intercept, using means and covariances computed in one pass.

    The coefficients are None if the solution isn't unique, whereas MLlib would return an arbitrary solution.
    """
    columns = [f"double({name})" for name in (*features, target)]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    moments = aggregate(
        training_df,
        examples="count(*)",
        means=f"array({', '.join(f'avg({column})' for column in columns)})",
        varies=f"array({', '.join(f'min({column}) < max({column})' for column in columns)})",
        covariances=f"array({', '.join(f'covar_pop({columns[i]}, {columns[j]})' for i, j in index_pairs)})",
    ).first()
    terms = (*features, INTERCEPT)
    singular_fit = LinearFit(dict.fromkeys(terms), moments.examples, None)
    if not all(moments.varies[:-1]):
        return singular_fit

    covariance = np.empty((len(columns), len(columns)))
    for (i, j), value in zip(index_pairs, moments.covariances, strict=True):
        covariance[i, j] = covariance[j, i] = value
    stddevs = np.sqrt(covariance.diagonal()[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _RANK_TOLERANCE:
        return singular_fit

    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / stddevs) / stddevs
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    r_squared = (
        float(slopes @ covariance[:-1, -1] / covariance[-1, -1])
        if moments.varies[-1]
        else None
    )
    return LinearFit(
        dict(zip(terms, map(float, (*slopes, intercept)), strict=True)),
        moments.examples,
        r_squared,
    )


def fit_logistic(
    training_df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str,
    l2_penalty: float,
) -> LogisticFit:
    """Fit logistic regression, minimizing mean log loss plus `l2_penalty` times the sum of squared unscaled slopes.

    `weight` is the number of examples each row represents. The coefficients are None unless both classes are present.
    """
    training_df = checkpoint_frame(training_df.selectExpr(*features, label, weight))
    total, positives = aggregate(
        training_df,
        total=integer_sum(weight),
        positives=integer_sum(weight, f"{label} = 1"),
    ).first()
    terms = (*features, INTERCEPT)
    if positives in (0, total):
        return LogisticFit(dict.fromkeys(terms), total, positives)

    # MLlib scales the L2 term by regParam / 2, so double the penalty.
    estimator = LogisticRegression(
        labelCol=label,
        weightCol=weight,
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-9,
        maxIter=300,
    )
    model = estimator.fit(
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            training_df
        )
    )
    coefficients = map(float, (*model.coefficients, model.intercept))
    return LogisticFit(dict(zip(terms, coefficients, strict=True)), total, positives)
