"""Data quality reports on raw records: missing values, parse failures and spelling variants."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidloom.operators.cleaning import clean
from bidloom.operators.ranking import descending_order
from bidloom.operators.summary import SummarySpec, added_up, finish, subtotals
from bidloom.schema import RAW_FIELDS

_PARSED_FIELDS = ("datetime", "revenue", "avg_time")


def profile_fields(raw_df: DataFrame) -> DataFrame:
    """Count the missing, unparseable and distinct cleaned values of each bid field.

    All fields are profiled in one scan. Map-side aggregation combines equal values before the
    shuffle, which then distributes each field's distinct values across the cluster.
    """
    null_flags = {f"_{name}_missing": F.col(name).isNull() for name in RAW_FIELDS}
    cleaned_df = clean(raw_df.withColumns(null_flags))
    field_types = dict(cleaned_df.select(*RAW_FIELDS).dtypes)
    dtypes = sorted(set(field_types.values()))

    def build_field_struct(position: int, name: str) -> Column:
        values = (
            F.col(name) if dtype == field_types[name] else F.lit(None).cast(dtype)
            for dtype in dtypes
        )
        return F.struct(
            F.lit(position).alias("position"),
            F.col(f"_{name}_missing").alias("was_missing"),
            *(value.alias(f"value_{i}") for i, value in enumerate(values)),
        )

    unpivoted_df = cleaned_df.select(
        F.inline(
            F.array(*(build_field_struct(*field) for field in enumerate(RAW_FIELDS)))
        )
    )
    has_value = reduce(
        Column.__or__, (F.col(f"value_{i}").isNotNull() for i in range(len(dtypes)))
    )
    profile_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("records"),
            F.sum(F.when(F.col("was_missing"), F.col("count"))).alias("missing"),
            F.sum(F.when(~F.col("was_missing") & ~has_value, F.col("count"))).alias(
                "unreadable"
            ),
            F.count_if(has_value).alias("distinct_values"),
        )
    )
    fields_df = raw_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.posexplode(F.lit(list(RAW_FIELDS))).alias("position", "field")
    )
    return fields_df.join(profile_df, "position", "left").drop("position").fillna(0)


def find_unparseable_patterns(raw_df: DataFrame) -> DataFrame:
    """Group unparseable values by field and pattern, with a ``records`` count and an ``example``.

    A pattern replaces each run of digits with ``9``, so ``$1,007.50`` becomes ``$9,9.9``.
    """
    cleaned_df = clean(
        raw_df.withColumns({f"_{name}_text": F.col(name) for name in _PARSED_FIELDS})
    )

    def get_unparseable_text(name: str) -> Column:
        return F.when(F.col(name).isNull(), F.col(f"_{name}_text"))

    return (
        _unpivot_fields(
            cleaned_df,
            {name: get_unparseable_text(name) for name in _PARSED_FIELDS},
            "text",
        )
        .groupBy("field", F.regexp_replace("text", "[0-9]+", "9").alias("form"))
        .agg(F.count("*").alias("records"), F.min("text").alias("example"))
    )


def find_spelling_variants(bids: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find spellings that differ from a more frequent one only in case, padding or Unicode form.

    Summaries group by exact string value, so each variant forms a separate group. The result can
    be used as a mapping from ``spelling`` to ``usual_spelling``.
    """
    spelling_counts_df = (
        _unpivot_fields(bids, {name: F.col(name) for name in fields}, "spelling")
        .groupBy("field", "spelling")
        .agg(F.count("*").alias("records"))
    )
    normalized_key = _word("spelling")
    frequency_window = Window.partitionBy("field", normalized_key).orderBy(
        *descending_order("records", "spelling")
    )
    return spelling_counts_df.withColumns(
        {
            f"usual_{name}": F.first(name).over(frequency_window)
            for name in ("spelling", "records")
        }
    ).filter(F.col("spelling") != F.col("usual_spelling"))


def summarize_with_canonical_spellings(bids: DataFrame, spec: SummarySpec) -> DataFrame:
    """Summarize bids with each dimension value normalized to its most frequent spelling.

    Variants are defined as in ``find_spelling_variants``. They are counted and replaced in the
    subtotals, so the input is scanned only once.
    """
    subtotals_df = subtotals(bids, spec, F.count("*").alias("_records"))
    for dimension in spec.dimensions:
        spelling_window = (
            Window.partitionBy("_word").orderBy(dimension).rangeBetween(0, 0)
        )
        frequency_window = Window.partitionBy("_word").orderBy(
            *descending_order("_uses", dimension)
        )
        subtotals_df = (
            subtotals_df.withColumn("_word", _word(dimension))
            .withColumn("_uses", F.sum("_records").over(spelling_window))
            .withColumn(dimension, F.first(dimension).over(frequency_window))
        )
    return finish(subtotals_df.groupBy(*spec.keys).agg(*added_up(spec)), spec)


def _word(column: str) -> Column:
    """Return a comparison key that ignores case, surrounding spaces and Unicode form."""
    return F.collate(F.trim(column), "UNICODE_CI")


def _unpivot_fields(
    df: DataFrame, exprs: Mapping[str, Column], value_column: str
) -> DataFrame:
    """Unpivot ``exprs`` to one row per record and ``field``, dropping null values."""
    structs = (
        F.struct(F.lit(field).alias("field"), exprs[field].alias(value_column))
        for field in exprs
    )
    return df.select(F.inline(F.array(*structs))).dropna()
