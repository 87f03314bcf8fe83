"""Segments of traders that bid, time out and earn alike."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from bidloom.functions.parsing import is_finite
from bidloom.operators.relational import where_parsed
from bidloom.storage import checkpoint

# Each rate is the trader's total of a measure over its total requests.
RATES = {"bid_rate": "bids", "timeout_rate": "timeouts", "revenue_rate": "revenue"}

_TRADERS_PER_TASK = 250_000
_MIN_TASKS = 8

# A rate that varies by less than this share of its mean differs only by floating-point error.
_ZERO_SPREAD_TOLERANCE = 1e-12


def segment_traders(
    bids: DataFrame, segments: int = 4, seed: int = 0, starts: int = 2
) -> DataFrame:
    """Each trader's rates and its k-means ``segment`` on the standardised rates.

    The best of several ``starts`` is kept, since one alone may settle in a poor optimum.
    """
    rates = checkpoint(trader_rates(bids))
    moments = [F.struct(F.avg(rate), F.stddev_pop(rate)).alias(rate) for rate in RATES]
    overall = rates.agg(F.count("*").alias("traders"), *moments).first()
    if overall.traders == 0:
        return rates.withColumn("segment", F.lit(0))

    # K-means draws its start by position. Laying the traders out by id makes the segments depend
    # on data and seed alone, not on the cluster or on how the input was divided.
    features = array_to_vector(
        F.array(*(_standardise(rate, overall) for rate in RATES))
    )
    points = checkpoint(
        rates.repartition(
            max(overall.traders // _TRADERS_PER_TASK, _MIN_TASKS), "traderid"
        )
        .sortWithinPartitions("traderid")
        .withColumn("features", features)
    )
    # The block solver fails on fewer distinct points than segments.
    kmeans = KMeans(
        k=segments,
        initSteps=segments,
        maxIter=100,
        tol=1e-3,
        solver="row",
        predictionCol="segment",
    )
    models = [
        kmeans.setSeed(seed * starts + start).fit(points) for start in range(starts)
    ]
    best = min(
        models, key=lambda model: round(model.summary.trainingCost / overall.traders, 9)
    )
    return best.transform(points).drop("features")


def trader_rates(bids: DataFrame) -> DataFrame:
    """The ``RATES`` of each trader, from its records that have all the measures."""
    complete = bids.filter(F.col("requests") > 0).dropna(
        subset=["traderid", "bids", "timeouts"]
    )
    return (
        where_parsed(complete, is_finite(F.col("revenue")))
        .groupBy("traderid")
        .agg(
            *(
                (F.sum(measure) / F.sum("requests")).alias(rate)
                for rate, measure in RATES.items()
            )
        )
    )


def _standardise(rate: str, overall: Row) -> Column:
    mean, deviation = overall[rate]
    if deviation <= _ZERO_SPREAD_TOLERANCE * abs(mean):
        return F.lit(0.0)
    return (F.col(rate) - mean) / deviation
