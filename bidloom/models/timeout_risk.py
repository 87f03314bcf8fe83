"""Model of a request's timeout probability given exchange, device and response time.

The model is a logistic regression. Its log odds are an intercept, plus an effect for the exchange
and for the device, plus a piecewise linear function of the log response time.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidloom.storage import checkpoint

_CATEGORICAL_COLUMNS = ("exchange", "device")

# Knots of the response-time spline, in ms. The risk is constant beyond the boundary knots.
_SPLINE_KNOTS = (1, 64, 256, 1024, 4096, 65536)
_TYPICAL_RESPONSE_TIME = 256
_BANDS_PER_DOUBLING = 8

# Weight, in requests, of the prior that shrinks effects with little data towards zero.
_PRIOR_STRENGTH = 20
_MAX_LOG_ODDS = 15.0


@dataclass(frozen=True)
class TimeoutRiskModel:
    """A fitted model, stored as plain coefficients. Scoring uses only built-in expressions."""

    intercept: float
    effects: Mapping[str, Mapping[str, float]]
    time_slopes: Sequence[float]

    def score(self, records: DataFrame, output_col: str = "p_timeout") -> DataFrame:
        """Add each record's timeout probability, strictly between 0 and 1.

        Unseen categories have no effect. Effects are joined as lookup tables, which Spark
        broadcasts only if they are small.
        """
        terms = zip(
            self.time_slopes, _time_features(_response_time_band()), strict=True
        )
        log_odds = sum(
            (slope * feature for slope, feature in terms), F.lit(self.intercept)
        )
        scored = records
        for column, effects in self.effects.items():
            lookup = pa.table(
                [list(effects), list(effects.values())], ["category", "effect"]
            )
            lookup = records.sparkSession.createDataFrame(lookup)
            scored = scored.join(
                lookup, _category_label(column) == lookup["category"], "left"
            )
            log_odds += F.zeroifnull(lookup["effect"])
        probability = 1 / (1 + F.exp(-_clamp(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))
        return scored.select(records["*"], probability.alias(output_col))


def filter_valid_records(bids: DataFrame) -> DataFrame:
    """Keep records with positive ``requests`` and ``timeouts`` between 0 and ``requests``."""
    return bids.filter(
        (F.col("requests") > 0) & F.col("timeouts").between(0, F.col("requests"))
    )


def fit_timeout_risk(
    records: DataFrame, max_iter: int = 50, flood_share: float | None = None
) -> TimeoutRiskModel:
    """Fit the model to the output of ``filter_valid_records``, counting each request as one trial.

    The records are scanned once and aggregated by exchange, device and response-time band; the
    solver iterates over those groups. Every exchange and device, including null, gets its own
    effect. The features are sparse, so their cost does not depend on cardinality.

    Set ``flood_share`` to downweight large groups if a single incident could inflate their request
    counts. A group with that share of all requests gets half weight.
    """
    counts_df = records.groupBy(
        *_CATEGORICAL_COLUMNS, _response_time_band().alias("band")
    ).agg(F.sum("requests").alias("requests"), F.sum("timeouts").alias("timeouts"))
    # Add one pseudocount per class so that the fit is defined even if either class is missing.
    pseudocounts_df = records.sparkSession.sql("SELECT 2L AS requests, 1L AS timeouts")
    train_df = counts_df.unionByName(pseudocounts_df, allowMissingColumns=True)
    train_df = checkpoint(
        train_df.withColumns(
            {column: _category_label(column) for column in _CATEGORICAL_COLUMNS}
        )
    )
    total_requests = train_df.agg(F.sum("requests")).first()[0]
    train_df, categories = _with_features(train_df)

    requests = F.col("requests")
    timeouts = F.col("timeouts")
    discount = (
        1 if flood_share is None else 1 + requests / (flood_share * total_requests)
    )
    weights = F.array((requests - timeouts) / discount, timeouts / discount)
    # LogisticRegression uses a line search. GeneralizedLinearRegression does not, and diverges on
    # large groups with no timeouts.
    lr = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_STRENGTH / total_requests,
        standardization=False,
        maxIter=max_iter,
    )
    model = lr.fit(
        train_df.select("features", F.posexplode(weights).alias("label", "weight"))
    )

    coefficients = iter(model.coefficients.toArray().tolist())
    effects = {
        column: dict(zip(values, islice(coefficients, len(values)), strict=True))
        for column, values in zip(_CATEGORICAL_COLUMNS, categories, strict=True)
    }
    return TimeoutRiskModel(model.intercept, effects, tuple(coefficients))


def _with_features(df: DataFrame) -> tuple[DataFrame, Sequence[Sequence[str]]]:
    """Add a sparse ``features`` column; also return the category labels in feature order."""
    index_cols, one_hot_cols = (
        [f"{column}_{suffix}" for column in _CATEGORICAL_COLUMNS]
        for suffix in ("number", "mark")
    )
    indexer = StringIndexer(
        inputCols=list(_CATEGORICAL_COLUMNS), outputCols=index_cols
    ).fit(df)
    df = indexer.transform(df)
    encoder = OneHotEncoder(
        inputCols=index_cols, outputCols=one_hot_cols, dropLast=False
    ).fit(df)
    time_cols = {
        f"time_{i}": feature for i, feature in enumerate(_time_features(F.col("band")))
    }
    assembler = VectorAssembler(
        inputCols=[*one_hot_cols, *time_cols], outputCol="features"
    )
    return (
        assembler.transform(encoder.transform(df).withColumns(time_cols)),
        indexer.labelsArray,
    )


def _category_label(column: str) -> Column:
    """Build a non-null, non-empty category label, as the feature encoders require."""
    return F.concat_ws("=", F.lit(column), column)


def _response_time_band() -> Column:
    """Return log2 of the response time, rounded to the nearest band, or null if it is missing."""
    time = F.col("avg_time")
    bands = F.rint(
        F.log2(_clamp(time, _SPLINE_KNOTS[0], _SPLINE_KNOTS[-1])) * _BANDS_PER_DOUBLING
    )
    return F.when(time.isNotNull() & ~F.isnan(time), bands / _BANDS_PER_DOUBLING)


def _time_features(band: Column) -> list[Column]:
    """Return a missing-value indicator and a linear spline basis centred on the typical band."""
    typical_band = F.lit(math.log2(_TYPICAL_RESPONSE_TIME))
    spline_basis = (
        _clamp(F.coalesce(band, typical_band), low, high)
        - _clamp(typical_band, low, high)
        for low, high in pairwise(map(math.log2, _SPLINE_KNOTS))
    )
    return [band.isNull().cast("double"), *spline_basis]


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))
