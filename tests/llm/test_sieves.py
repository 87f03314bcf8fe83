"""Test the per-group Bloom filters."""

import pytest
from pyspark.sql import functions as F

from bidloom.llm.sieves import build_bloom_filters, might_contain


@pytest.mark.parametrize(
    ("capacity", "most_wrong"), [(0, 4000), (2000, 300), (500_000, 3)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, capacity, most_wrong
):
    hashes_df = spark.range(4000).selectExpr("id % 2 AS owner", "xxhash64(id) AS hash")
    filters_df = build_bloom_filters(
        hashes_df.withColumn("capacity", F.lit(capacity)), ["owner"]
    )
    pairs_df = hashes_df.crossJoin(filters_df.withColumnRenamed("owner", "judge"))
    matches_df = pairs_df.filter(might_contain(F.col("sieve"), F.col("hash")))
    assert matches_df.filter("owner = judge").count() == 4000
    assert matches_df.filter("owner != judge").count() <= most_wrong
