"""Ordinary least squares regression for many groups at once."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import alias_columns
from skyledger.functions.statistics import varies

# A predictor is considered collinear if the earlier ones leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    target: str,
    predictors: Sequence[str],
    min_rows: int = 1,
) -> DataFrame:
    """Return `rows`, `intercept`, a coefficient named after each predictor, and `rmse` for each group.

    Inputs must be non-null. Each group is partially aggregated to its means and covariances before the shuffle. The
    normal equations are then solved by Gaussian elimination using column expressions. The fit is null for groups with
    fewer than `min_rows` rows or no unique solution.
    """
    variables = [*predictors, target]
    num_predictors = len(predictors)
    upper_triangle = list(combinations_with_replacement(range(num_predictors + 1), 2))

    def cell(i: int, j: int) -> Column:
        return F.col(f"_cell_{i}_{j}")

    equations = df.groupBy(*keys).agg(
        F.count("*").alias("rows"),
        reduce(operator.and_, map(varies, predictors)).alias("_varied"),
        *[F.avg(name).alias(f"_mean_{index}") for index, name in enumerate(variables)],
        *[
            F.var_pop(name).alias(f"_variance_{index}")
            for index, name in enumerate(predictors)
        ],
        *[
            F.covar_pop(variables[i], variables[j]).alias(f"_cell_{i}_{j}")
            for i, j in upper_triangle
        ],
    )
    for pivot in range(num_predictors):
        reduced = {
            (i, j): cell(i, j)
            - F.try_divide(cell(pivot, i) * cell(pivot, j), cell(pivot, pivot))
            for i, j in upper_triangle
            if i > pivot
        }
        equations = equations.withColumns(
            {f"_cell_{i}_{j}": value for (i, j), value in reduced.items()}
        )
    for i in reversed(range(num_predictors)):
        known_terms = sum(
            cell(i, k) * F.col(predictors[k]) for k in range(i + 1, num_predictors)
        )
        equations = equations.withColumn(
            predictors[i],
            F.try_divide(cell(i, num_predictors) - known_terms, cell(i, i)),
        )

    independence_checks = [
        cell(i, i) > _COLLINEARITY_TOLERANCE * F.col(f"_variance_{i}")
        for i in range(num_predictors)
    ]
    is_solvable = reduce(
        operator.and_,
        independence_checks,
        F.col("_varied") & (F.col("rows") >= min_rows),
    )
    offset = sum(
        F.col(name) * F.col(f"_mean_{index}") for index, name in enumerate(predictors)
    )
    fit = {
        "intercept": F.col(f"_mean_{num_predictors}") - offset,
        **{name: F.col(name) for name in predictors},
        # The target variance remaining after elimination is the mean squared residual.
        "rmse": F.sqrt(F.greatest(cell(num_predictors, num_predictors), F.lit(0.0))),
    }
    return equations.select(
        *keys,
        "rows",
        *alias_columns(
            {name: F.when(is_solvable, value) for name, value in fit.items()}
        ),
    )
