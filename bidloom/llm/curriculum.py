"""Mix data sources with weights that vary over training, using only built-in expressions.

A source's schedule lists its weights at evenly spaced points from the start of training (0) to the
end (1), with linear interpolation in between. The schedule's integral determines how many words the
source contributes. Its cumulative integral gives the number of words due by each point, and
inverting it gives each document its position in training.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidloom.llm.documents import once, pack_columns, unpack_columns, word_count
from bidloom.llm.scratch import stored
from bidloom.operators.skew import with_running_totals

Schedule = Sequence[float]


def build_source_schedules(
    spark: SparkSession, schedules: Mapping[str | None, Schedule]
) -> DataFrame:
    """Build a DataFrame of ``source`` and ``schedule``. A single-weight schedule is constant."""
    rows = [
        (source, _validate_schedule(schedule)) for source, schedule in schedules.items()
    ]
    return spark.createDataFrame(rows, "source string, schedule array<double>")


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Schedule]
) -> DataFrame:
    """Assign schedules round-robin to the distinct sources, in code point order with nulls last."""
    numbered_sources = with_running_totals(
        documents.select("source").distinct(),
        [],
        [F.asc_nulls_last("source")],
        {"n": F.lit(1)},
    )
    schedule_array = F.array(
        *(F.lit(_validate_schedule(schedule)) for schedule in schedules)
    )
    schedule_index = ((F.col("running_n") - 1) % len(schedules)).cast("int")
    return numbered_sources.select(
        "source", F.get(schedule_array, schedule_index).alias("schedule")
    )


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document is sampled and at which training positions.

    A total of ``budget`` times the corpus size is allocated to the sources in proportion to their
    mean weights. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources. Every epoch reads a source in the same order, determined by
    ``seed``, and a document is sampled whole if its midpoint falls before the target. A source
    therefore deviates from its target by at most half a document.

    Returns every row with ``size`` (word count by default), ``source_size``, ``target``, ``taken``
    (size times sample count) and its training ``positions`` in ascending order. Existing columns
    with those names are replaced; others pass through. Null is treated as a regular source, and
    sources without a schedule are not sampled. Null and empty texts have size 0 and are never
    sampled. Each row counts as a separate document, even if it is a duplicate or has a null id.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs must be at least 1"
        )
    size = (
        word_count(F.col("text")) if size is None else F.zeroifnull(size).cast("long")
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("source")
    packed_df = pack_columns(documents, source_key, once(size).alias("size"))
    packed_df = packed_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), "row.doc_id", "size")
    )

    # Hash the largest source's n documents into sqrt(n) buckets, so no task sums more than sqrt(n) rows.
    max_source_rows = (
        documents.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    )
    packed_df = packed_df.withColumn(
        "lane", F.pmod("draw", F.lit(math.isqrt(max_source_rows)))
    )
    bucket_sizes = stored(
        packed_df.groupBy("source", "lane").agg(F.sum("size").alias("size")), "lanes"
    )
    targets = _compute_source_targets(
        bucket_sizes, schedules.select(source_key, "schedule"), budget, max_epochs
    )
    bucket_offsets = bucket_sizes.select(
        "source",
        "lane",
        _preceding_size(Window.partitionBy("source").orderBy("lane")).alias("start"),
    ).join(targets, "source")

    tiebreakers = [
        f"row.{name}" for name in ("doc_id", "text") if name in documents.columns
    ]
    bucket_window = Window.partitionBy("source", "lane").orderBy("draw", *tiebreakers)
    with_midpoints = packed_df.join(
        stored(bucket_offsets, "starts"), ["source", "lane"]
    ).withColumn(
        "middle", F.col("start") + _preceding_size(bucket_window) + F.col("size") / 2
    )
    epoch_midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: F.col("middle") + epoch * F.col("source_size"),
    )
    sampled = F.filter(
        epoch_midpoints,
        lambda midpoint: (F.col("size") > 0) & (midpoint < F.col("target")),
    )
    positions = F.transform(
        sampled,
        lambda midpoint: _schedule_quantile(
            F.col("schedule"), F.col("due"), midpoint / F.col("target")
        ),
    )
    output_cols = {name: F.col(name) for name in ("size", "source_size", "target")}
    return unpack_columns(
        with_midpoints,
        {
            **output_cols,
            "taken": F.col("size") * F.size(sampled),
            "positions": positions,
        },
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a ``plan_mix`` into one row per sample, with 0-based ``epoch``, sorted by ``position``."""
    samples = pack_columns(plan, F.posexplode("positions").alias("epoch", "position"))
    samples = unpack_columns(
        samples, {name: F.col(name) for name in ("epoch", "position")}
    )
    return samples.drop("positions").orderBy("position", "source", "doc_id")


def with_sequence(stored_order: DataFrame) -> DataFrame:
    """Add a 0-based ``sequence`` number to a stored ``training_order`` without sorting its rows.

    Spark writes sorted data to files in filename order, but may read them back in any order.
    ``sequence`` is null for rows that are not read directly from Parquet files.
    """
    try:
        packed_df = pack_columns(
            stored_order, F.col("_metadata.file_path"), F.col("_metadata.row_index")
        )
    except AnalysisException:
        return stored_order.withColumn("sequence", F.lit(None).cast("long"))
    file_counts = packed_df.groupBy("file_path").count()
    file_order = [F.length("file_path"), F.col("file_path")]
    file_counts = with_running_totals(
        file_counts, [], file_order, {"n": F.col("count")}
    )
    file_offsets = file_counts.select(
        "file_path", (F.col("running_n") - F.col("count")).alias("start")
    )
    packed_df = packed_df.join(stored(file_offsets, "starts"), "file_path")
    return unpack_columns(packed_df, {"sequence": F.col("start") + F.col("row_index")})


def _validate_schedule(schedule: Schedule) -> list[float]:
    if not schedule or not all(0 <= weight < math.inf for weight in schedule):
        raise ValueError("a schedule needs weights that are finite and not negative")
    return [float(weight) for weight in schedule] * (2 if len(schedule) == 1 else 1)


def _preceding_size(window: Window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("size").over(running_window) - F.col("size")


def _compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Set each source's target to its weight times a common scale factor, up to its epoch cap.

    Sources reach their caps in order of cap / weight. Assuming that all sources before a given one
    are capped yields a lower bound on the scale factor, and the largest such bound is exact.
    """
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(schedules, "source", "left")
        .withColumn("due", _cumulative_integral(F.col("schedule")))
        .withColumn("weight", F.zeroifnull(F.try_element_at("due", F.lit(-1))))
    )
    sources = stored(sources, "sources")
    total_target = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    running_totals = with_running_totals(
        sources.filter(weight > 0),
        [],
        [cap / weight, F.col("source")],
        {"weight": weight, "ceiling": cap},
    )
    remaining_size = total_target - (F.col("running_ceiling") - cap)
    remaining_weight = F.greatest(
        F.col("overall_weight") - F.col("running_weight") + weight, weight
    )
    scale_factor = (
        running_totals.agg(F.max(remaining_size / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn("target", F.least(weight * scale_factor, cap)).drop(
        "weight"
    )


def _cumulative_integral(schedule: Column) -> Column:
    """Return the cumulative area under a schedule at each point, using the trapezoidal rule."""
    num_steps = F.size(schedule) - 1

    def accumulate_area(areas: Column, step: Column) -> Column:
        area = (F.get(schedule, step - 1) + F.get(schedule, step)) / (2 * num_steps)
        return F.array_append(areas, F.get(areas, step - 1) + area)

    return F.aggregate(F.sequence(F.lit(1), num_steps), F.lit([0.0]), accumulate_area)


def _schedule_quantile(
    schedule: Column, cumulative_areas: Column, fraction: Column
) -> Column:
    """Return the position where a schedule reaches ``fraction`` of its total area; 0 < fraction < 1."""
    num_steps = F.size(schedule) - 1
    target_area = fraction * F.get(cumulative_areas, num_steps)
    step = F.size(F.filter(cumulative_areas, lambda area: area < target_area)) - 1
    left = F.get(schedule, step)
    right = F.get(schedule, step + 1)
    residual = (target_area - F.get(cumulative_areas, step)) * num_steps
    # Solve left*x + (right - left)*x^2/2 = residual, in a form that also works when left == right.
    sqrt_discriminant = F.sqrt(
        F.greatest(left * left + 2 * (right - left) * residual, F.lit(0.0))
    )
    return (step + 2 * residual / (left + sqrt_discriminant)) / num_steps
