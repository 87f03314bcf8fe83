"""Star schema for bid records: one fact table and four dimensions with stable surrogate keys.

All five are append-only versioned tables. Each load is committed to them one at a time under its
name, so an interrupted load can be retried and rerunning a completed load is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidloom.operators.ranking import ascending
from bidloom.operators.relational import null_safe_join
from bidloom.operators.skew import with_running_totals
from bidloom.schema import RAW_FIELDS
from bidloom.sources.versioned import VersionedTable, read_versioned, make_short_label
from bidloom.storage import scratch_scope, scratch_table

DIMENSIONS = {
    "exchange": ("exchange",),
    "device": ("device",),
    "account": ("traderid", "trader"),
    "site": ("domain", "country"),
}

_DIMENSION_COLUMNS = tuple(
    column for columns in DIMENSIONS.values() for column in columns
)


def load_bid_star(records: DataFrame, base_dir: str, load_name: str) -> None:
    """Load clean records into the star schema in ``base_dir``, creating it on the first load.

    Dimension values are matched by exact, null-safe equality. New values get the next available
    surrogate keys.
    """
    spark = records.sparkSession
    label = make_short_label(load_name)
    facts = VersionedTable(spark, f"{base_dir}/facts")
    if facts.has(label):
        return
    with scratch_scope(spark):
        # Find the distinct values of all dimensions in a single scan.
        grouping_flags = (
            F.grouping(DIMENSIONS[name][0]).alias(f"not_{name}") for name in DIMENSIONS
        )
        values = records.groupingSets(
            list(DIMENSIONS.values()), *_DIMENSION_COLUMNS
        ).agg(*grouping_flags)
        values = scratch_table(values, "values")
        for name, columns in DIMENSIONS.items():
            dimension = VersionedTable(spark, f"{base_dir}/{name}")
            dimension_values = values.filter(F.col(f"not_{name}") == 0).select(*columns)
            _append_new_dimension_values(
                dimension, dimension_values, f"{name}_key", label
            )
            records = null_safe_join(records, dimension.read(), columns)
    facts.append(records.drop(*_DIMENSION_COLUMNS), label)


def read_bid_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join facts to their dimensions; return any extra columns, the bid fields and the four keys."""
    df = read_versioned(spark, f"{base_dir}/facts")
    keys = [f"{name}_key" for name in DIMENSIONS]
    for name, key in zip(DIMENSIONS, keys, strict=True):
        df = df.join(read_versioned(spark, f"{base_dir}/{name}"), key)
    return df.select(*df.drop(*RAW_FIELDS, *keys).columns, *RAW_FIELDS, *keys)


def _append_new_dimension_values(
    dimension: VersionedTable, values: DataFrame, key: str, label: str
) -> None:
    columns = values.columns
    max_key = 0
    if dimension.latest().number:
        existing = dimension.read()
        max_key = existing.agg(F.max(key)).first()[0] or 0
        values = null_safe_join(values, existing.select(*columns), columns, "left_anti")
    numbered = with_running_totals(
        values, [], ascending(*columns), {"number": F.lit(1)}
    )
    new_rows = numbered.select((F.col("running_number") + max_key).alias(key), *columns)
    dimension.append(new_rows, label)
