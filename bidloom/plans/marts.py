"""Jobs that rebuild data marts. Readers see the previous version until the new one is committed."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidloom.operators.relational import where_parsed
from bidloom.operators.star import StarSchema
from bidloom.operators.summary import (
    DAILY_SUMMARY,
    SummarySpec,
    finish,
    roll_up,
    subtotals,
    with_means,
)
from bidloom.reports.reach import build_daily_trader_sketches
from bidloom.reports.star import yearly_growth
from bidloom.sources.versioned import VersionedTable


def write_brand_revenue(star: StarSchema, path: str) -> DataFrame:
    """Write each brand's yearly revenue and growth by category and region; return the table."""
    return _overwrite_table(yearly_growth(star), path)


def write_trader_sketches(records: DataFrame, path: str) -> DataFrame:
    """Write a compact sketch of the distinct traders per exchange and day; return the table.

    ``reports.reach.estimate_rolling_reach`` uses the sketches to estimate reach over any window of
    days without rescanning the records.
    """
    valid_df = where_parsed(
        records.filter(F.col("traderid").isNotNull()), F.isnotnull("datetime")
    )
    return _overwrite_table(build_daily_trader_sketches(valid_df), path)


def write_summary_rollups(
    records: DataFrame,
    base_dir: str,
    grains: Sequence[str] = ("hour", "day", "month"),
    spec: SummarySpec = DAILY_SUMMARY,
) -> dict[str, DataFrame]:
    """Write one summary table per grain under ``base_dir`` and return them keyed by grain.

    Only the first grain is aggregated from the records; each later one rolls up the previous table.
    """

    def write_summary(totals: DataFrame, grain: str) -> DataFrame:
        return _overwrite_table(with_means(totals, spec), f"{base_dir}/{grain}")

    finest_grain = grains[0]
    summaries = {
        finest_grain: write_summary(
            subtotals(records, spec.per(finest_grain)), finest_grain
        )
    }
    for prev_grain, grain in pairwise(grains):
        summaries[grain] = write_summary(
            roll_up(summaries[prev_grain], spec.per(prev_grain), grain), grain
        )
    return {
        grain: finish(totals, spec.per(grain)) for grain, totals in summaries.items()
    }


def _overwrite_table(df: DataFrame, path: str) -> DataFrame:
    table = VersionedTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
