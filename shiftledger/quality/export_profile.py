"""Data profiling for all columns of CSV exports, including those that are not loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import all_of, explode_rows, alias_columns
from shiftledger.functions.csv_fields import HEADERS, split_fields, parse_field
from shiftledger.operators.frames import union
from shiftledger.operators.joins import broadcast_if_small, with_group_aggregates
from shiftledger.operators.staging import materialize
from shiftledger.quality.profiling import WHOLE_TABLE, profile_report, with_passed
from shiftledger.rules import PLAUSIBLE_RANGES
from shiftledger.schema import CORE_FIELDS
from shiftledger.sources.exports import LINES_PER_CHUNK, chunk_deliveries

ALL_DELIVERIES = "(all)"

_COUNT_COLUMNS = ("records", "null_values", "distinct_values", "out_of_range")
_NUMBER_HEADERS = [
    HEADERS[name] for name, sql_type in CORE_FIELDS.items() if sql_type == "INT"
]


def profile_staged(records: DataFrame) -> DataFrame:
    """Run ``profile_report`` on parsed exports, adding non-core columns to shape and null counts."""
    extra_fields = records.select(F.inline("other_fields")).groupBy("name")
    extra_fields = extra_fields.agg(F.count_if(F.isnull("value")).alias("nulls"))
    whole_table = F.lit(WHOLE_TABLE)
    extra_checks = explode_rows(
        {"check_name": F.lit(check), "column_name": column, "n": count}
        for check, column, count in (
            ("columns", whole_table, F.lit(1).cast("bigint")),
            ("nulls", whole_table, F.col("nulls")),
            ("nulls", F.col("name"), F.col("nulls")),
        )
    )
    report = union(
        [
            profile_report(records.select(*CORE_FIELDS)),
            extra_fields.select(extra_checks),
        ]
    )
    checks = report.groupBy("check_name", "column_name")
    return with_passed(
        checks.agg(F.sum("n").alias("n"), F.max("date_value").alias("date_value"))
    )


def profile_columns(
    deliveries: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Count null, distinct and out-of-range values for each column in the CSV headers.

    Returns one row per delivery and column, even without records, plus one row per column for
    ``ALL_DELIVERIES``. Integer fields are compared numerically; unparseable values count as null.

    Each chunk of lines is profiled within a single row. Values are deduplicated across chunks only
    for ``ALL_DELIVERIES`` and for deliveries that span multiple chunks.
    """
    keys = ("delivery", "column_name")
    partials = materialize(
        _profile_chunks(chunk_deliveries(deliveries, lines_per_chunk))
    )
    sums = {name: F.sum(name) for name in _COUNT_COLUMNS}
    totals = partials.groupBy(*keys).agg(
        *alias_columns(sums), (F.count("*") > 1).alias("is_divided")
    )
    totals = materialize(totals)

    multi_chunk = materialize(totals.filter("is_divided").select(*keys))
    join_condition = all_of(
        partials[name].eqNullSafe(multi_chunk[name]) for name in keys
    )
    to_recount = union(
        [
            _label_as_all_deliveries(partials),
            partials.join(broadcast_if_small(multi_chunk), join_condition, "semi"),
        ]
    )
    distinct_values = to_recount.select(*keys, F.explode("values")).distinct()
    distinct_counts = distinct_values.groupBy(*keys).agg(
        F.count("*").alias("distinct_values")
    )
    additive_counts = union(
        [_label_as_all_deliveries(totals), totals.filter("is_divided")]
    )
    additive_counts = additive_counts.withColumn("distinct_values", F.lit(0))
    merged = (
        union([additive_counts, distinct_counts])
        .groupBy(*keys)
        .agg(*alias_columns(sums))
    )

    profile = union(
        [totals.filter("NOT is_divided").drop("is_divided"), materialize(merged)]
    )
    with_column_count = with_group_aggregates(profile, ["delivery"], width=F.count("*"))
    column_count = F.col("width").cast("int").alias("header_columns")
    return with_column_count.select(
        *profile.columns[:3], column_count, *profile.columns[3:]
    )


def _profile_chunks(chunks: DataFrame) -> DataFrame:
    """Compute the counts and distinct ``values`` for each column in each chunk."""

    def extract_column(name: Column, position: Column) -> Column:
        def parse_as(sql_type: str) -> Column:
            return F.transform(
                "rows", lambda row: parse_field(F.get(row, position), sql_type)
            )

        numbers = F.when(
            name.isin(_NUMBER_HEADERS), parse_as("INT").cast("array<string>")
        )
        non_null = F.array_compact(numbers.otherwise(parse_as("STRING")))
        return F.struct(
            *alias_columns(
                {"column_name": name, "records": F.size("rows"), "filled": non_null}
            )
        )

    def count_out_of_range(bounds: tuple[int, int]) -> Column:
        return F.size(
            F.filter("filled", lambda value: ~value.try_cast("int").between(*bounds))
        )

    out_of_range_counts = (
        F.when(F.col("column_name") == HEADERS[field], count_out_of_range(bounds))
        for field, bounds in PLAUSIBLE_RANGES.items()
    )
    counts = {
        "records": F.col("records"),
        "null_values": F.col("records") - F.size("filled"),
        "distinct_values": F.size("values"),
        "out_of_range": F.coalesce(*out_of_range_counts),
    }
    parsed = chunks.select(
        "file_id", "header", F.transform("chunk", split_fields).alias("rows")
    )
    per_column = parsed.select(
        "file_id", F.inline(F.transform("header", extract_column))
    )
    return per_column.withColumn("values", F.array_distinct("filled")).select(
        F.col("file_id").cast("string").alias("delivery"),
        "column_name",
        "values",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def _label_as_all_deliveries(df: DataFrame) -> DataFrame:
    return df.withColumn("delivery", F.lit(ALL_DELIVERIES))
