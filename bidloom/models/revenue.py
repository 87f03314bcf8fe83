"""Per-exchange linear regression of revenue."""

from fractions import Fraction
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.functions.parsing import is_finite
from bidloom.operators.relational import where_parsed

# Maps each predictor column to the name of its coefficient.
PREDICTORS = {"requests": "per_request", "bids": "per_bid", "timeouts": "per_timeout"}

_RESULT_COLUMNS = ("intercept", *PREDICTORS.values(), "r2")

# Revenue is split into whole dollars, whose products can be summed exactly, and a small remainder.
_TERMS = ("one", *PREDICTORS, "dollars", "rest")


def fit_revenue(bids: DataFrame, min_records: int = 30) -> DataFrame:
    """Fit ordinary least squares of revenue on requests, bids and timeouts for each exchange.

    A single aggregation computes the sufficient statistics (sums of products), so an exchange's
    records are never shuffled to one task. Integer sums are exact and the system is solved in
    rational arithmetic, so a huge record causes no loss of precision and the singularity check
    needs no tolerance. If the solution is not unique, the coefficients and ``r2`` are null. ``r2``
    is also null if revenue is constant.
    """
    revenue = F.col("revenue")
    products = (
        _sum_of_products(*pair) for pair in combinations_with_replacement(_TERMS, 2)
    )
    return (
        where_parsed(bids.dropna(subset=list(PREDICTORS)), is_finite(revenue))
        .withColumns(
            {"one": F.lit(1), "dollars": F.zeroifnull(F.rint(revenue).try_cast("long"))}
        )
        .withColumn("rest", revenue - F.col("dollars"))
        .groupBy("exchange")
        .agg(
            F.count("*").alias("records"),
            F.array(*products).alias("sums"),
            (F.min(revenue) < F.max(revenue)).alias("varies"),
        )
        .filter(F.col("records") >= min_records)
        .withColumn("fit", _solve_normal_equations(F.col("sums"), F.col("varies")))
        .select("exchange", "records", "fit.*")
    )


def _sum_of_products(a: str, b: str) -> Column:
    """Return ``sum(a * b)`` as a string. Integer sums are exact up to 38 digits."""
    approx_sum = F.sum(F.col(a).cast("double") * F.col(b)).cast("string")
    if "rest" in (a, b):
        return approx_sum
    exact_sum = F.try_sum(F.col(a).cast("decimal(19, 0)") * F.col(b))
    return F.coalesce(exact_sum.cast("string"), approx_sum)


def _solve_normal_equations(sums: Column, has_variance: Column) -> Column:
    """Compute ``_RESULT_COLUMNS`` for each exchange by Gauss-Jordan elimination."""

    # Nested so that they are pickled by value and executors don't need the library installed.
    def solve(sum_strings: list[str], revenue_varies: bool) -> dict[str, float]:
        if not np.isfinite(np.array(sum_strings, float)).all():
            return {}
        matrix = np.empty((len(_TERMS),) * 2, object)
        upper = np.triu_indices(len(_TERMS))
        matrix[upper] = matrix.T[upper] = list(map(Fraction, sum_strings))
        matrix[-2] += matrix[-1]
        matrix[:, -2] += matrix[:, -1]
        matrix = matrix[:-1, :-1]

        residual_ss = []
        for pivot in range(len(matrix) - 1):
            if matrix[pivot, pivot] <= 0:
                return {}
            pivot_row = matrix[pivot] / matrix[pivot, pivot]
            matrix = matrix - np.outer(matrix[:, pivot], pivot_row)
            matrix[pivot] = pivot_row
            residual_ss.append(max(matrix[-1, -1], 0))
        fit = list(matrix[:-1, -1])
        if revenue_varies and residual_ss[0]:
            fit.append(1 - residual_ss[-1] / residual_ss[0])
        return dict(zip(_RESULT_COLUMNS, map(float, fit), strict=False))

    @F.arrow_udf(", ".join(f"{name} double" for name in _RESULT_COLUMNS))
    def solve_batch(sum_strings: pa.Array, revenue_varies: pa.Array) -> pa.Array:
        fits = map(solve, sum_strings.to_pylist(), revenue_varies.to_pylist())
        return pa.array(fits, pa.struct(dict.fromkeys(_RESULT_COLUMNS, pa.float64())))

    return solve_batch(sums, has_variance)
