"""Star schema for orders: an order line fact table with date, product and supplier dimensions.

The product and supplier dimensions grow over time, so the joins use no broadcast hints. Spark
broadcasts a dimension while its measured size is below the threshold. Otherwise it uses a plain
shuffle join, which lets adaptive query execution (AQE) split skewed keys across tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StarSchema:
    """The fact table and its three dimension tables. Dimension keys are unique."""

    lines: DataFrame
    dates: DataFrame
    parts: DataFrame
    suppliers: DataFrame

    def with_parts_and_suppliers(self, how: str = "inner") -> DataFrame:
        """Join the order lines to the product and supplier dimensions."""
        lines = self.lines.join(
            self.parts, F.col("lo_partkey") == F.col("p_partkey"), how
        )
        return lines.join(
            self.suppliers, F.col("lo_suppkey") == F.col("s_suppkey"), how
        )

    def joined(self, how: str = "inner") -> DataFrame:
        """Join the order lines to all three dimensions."""
        lines = self.with_parts_and_suppliers(how)
        return lines.join(self.dates, F.col("lo_orderdate") == F.col("d_datekey"), how)
