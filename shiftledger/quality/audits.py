"""Audits that trace bad data back to source files, terminals and misspelled labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.columns import (
    ColumnOrName,
    all_of,
    explode_rows,
    alias_columns,
    null_to_zero,
)
from shiftledger.functions.dates import month_name, parse_iso_date, weekday_name
from shiftledger.functions.measures import is_above, percent
from shiftledger.keys import resolve_labels
from shiftledger.operators.dedup import latest_per_key
from shiftledger.operators.frames import union
from shiftledger.operators.joins import (
    broadcast_if_small,
    lookup_join,
    with_group_aggregates,
)
from shiftledger.operators.staging import materialize
from shiftledger.schema import BUSINESS_KEY, FACT, MEASURES
from shiftledger.sources.exports import parse_core_fields, parse_delivery_lines
from shiftledger.star import Star, filter_facts_by_date


def export_file_audit(deliveries: DataFrame) -> DataFrame:
    """Report each file's shape, bad rows, date range and whether it is a duplicate or superseded."""
    # Compare files by hash to avoid shuffling their full contents.
    lines = parse_delivery_lines(
        deliveries.withColumn("digest", F.unhex(F.sha2("csv_text", 256)))
    )
    header_metrics = {
        "header_columns": F.size("header"),
        "missing_core_columns": F.size("positions")
        - F.size(F.array_remove("positions", -1)),
    }
    file_columns = ["file_id", "file_name", "digest", *header_metrics]
    is_ragged = F.array_size("fields") != F.col("header_columns")
    file_stats = (
        lines.select("*", *alias_columns(header_metrics), *parse_core_fields())
        .groupBy(*file_columns, *BUSINESS_KEY)
        .agg(F.count("row_no").alias("copies"), F.count_if(is_ragged).alias("ragged"))
        .groupBy(*file_columns)
        .agg(
            F.sum("copies").alias("records"),
            F.sum("ragged").alias("ragged_records"),
            F.sum(F.greatest(F.col("copies") - 1, F.lit(0))).alias("surplus_records"),
            F.min(parse_iso_date()).alias("first_date"),
            F.max(parse_iso_date()).alias("last_date"),
        )
    )
    file_stats = with_group_aggregates(
        materialize(file_stats), ["digest"], original_id=F.min("file_id")
    )
    return with_group_aggregates(
        file_stats, ["file_name"], newest_id=F.max("file_id")
    ).select(
        "file_id",
        "records",
        *header_metrics,
        "ragged_records",
        "surplus_records",
        "first_date",
        "last_date",
        F.nullif("original_id", "file_id").alias("same_text_as"),
        (F.col("newest_id") > F.col("file_id")).alias("superseded"),
    )


def audit_stated_values(records: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Count compared values and mismatches per machine and terminal-reported column.

    Month and weekday labels must match the production date. Percentages must be within
    ``tolerance`` of the values recomputed from the record's raw fields.
    """
    expected_ratios = {
        "stated_availability": percent("run_time_min", "planned_time_min"),
        "stated_performance": percent(
            F.col("actual_output_units").cast("bigint") * F.col("planned_time_min"),
            F.col("theoretical_max_output").cast("bigint") * F.col("run_time_min"),
        ),
        "stated_quality": percent("good_units", "actual_output_units"),
        "stated_oee": percent("good_units", "theoretical_max_output"),
    }
    # Each flag is null when there is nothing to compare.
    mismatch_flags = {
        "month_text": F.col("month_text") != month_name(),
        "weekday_text": F.col("weekday_text") != weekday_name(),
    }
    for column, expected in expected_ratios.items():
        mismatch_flags[column] = is_above(
            F.abs(F.nanvl(column, F.lit(None)) - expected), tolerance
        )
    findings = explode_rows(
        {
            "column_name": F.lit(name),
            "compared": F.count(name),
            "mismatches": F.count_if(name),
        }
        for name in mismatch_flags
    )
    return (
        records.filter(F.isnotnull("machine_id"))
        .withColumn("full_date", parse_iso_date())
        .select("machine_id", *alias_columns(mismatch_flags))
        .groupBy("machine_id")
        .agg(findings)
    )


def suggest_label_corrections(
    records: DataFrame, shifts: DataFrame, reasons: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest valid name for each shift or reason label missing from its dimension.

    The edit distance ignores case, spaces and punctuation. Ties are broken by the lowest key.
    """

    def suggest_for_column(column: str, labels: DataFrame) -> DataFrame:
        labels = labels.toDF("sk", "name")
        observed = records.select("machine_id", F.col(column).alias("name")).filter(
            F.isnotnull("name")
        )
        # Label dimensions are small and static, so collect each into an array with a scalar subquery.
        vocabulary = labels.select(F.collect_list(F.struct("sk", "name"))).scalar()

        def with_distance(entry: Column) -> Column:
            distance = F.levenshtein(
                _bare("raw_value"), _bare(entry["name"]), max_distance
            )
            return F.struct(distance.alias("distance"), entry.alias("entry"))

        candidates = F.filter(
            F.transform("vocabulary", with_distance), lambda x: x["distance"] >= 0
        )
        return (
            lookup_join(observed, labels, ["name"], "left_anti")
            .groupBy(
                F.lit(column).alias("column_name"), F.col("name").alias("raw_value")
            )
            .agg(
                F.count("*").alias("records"),
                F.count_distinct("machine_id").alias("machines"),
            )
            .withColumn("vocabulary", vocabulary)
            .withColumn("nearest", F.array_min(candidates))
        )

    suggestions = union(
        [
            suggest_for_column("shift_name", shifts.select("shift_sk", "shift_name")),
            suggest_for_column(
                "downtime_reason", reasons.select("reason_sk", "reason_name")
            ),
        ]
    )
    match_columns = F.col("nearest.entry.name").alias("suggestion"), "nearest.distance"
    return suggestions.select(
        "column_name", "raw_value", "records", "machines", *match_columns
    )


def reconcile_with_warehouse(records: DataFrame, star: Star) -> DataFrame:
    """Compare the latest record per loaded date, machine and shift with the stored fact rows."""
    business_key = ["full_date", "machine_id", "shift_name"]
    column_mapping = {"reason_sk": "reason_sk", **MEASURES}
    resolved = resolve_labels(
        records.filter(F.isnotnull("machine_id")), star.shifts, star.reasons
    )
    on_loaded_dates = lookup_join(
        resolved.drop("date_key"), star.dates, ["full_date"], "inner"
    )
    source = on_loaded_dates.filter(F.isnotnull("shift_sk")).select(
        *business_key,
        "record_id",
        "date_key",
        "shift_sk",
        *(
            F.col(field).alias(f"source_{column}")
            for column, field in column_mapping.items()
        ),
    )
    machine_keys = broadcast_if_small(star.machines.select("machine_id", "machine_sk"))
    latest = materialize(
        latest_per_key(source, business_key, "record_id").join(
            machine_keys, "machine_id", "left"
        )
    )

    facts = filter_facts_by_date(star, latest)
    is_equal = all_of(
        F.col(column) == F.col(f"source_{column}") for column in column_mapping
    )
    fact_stats = (
        lookup_join(
            facts, latest.filter(F.isnotnull("machine_sk")), FACT.natural_key, "inner"
        )
        .groupBy("record_id")
        .agg(
            F.count("*").alias("stored"),
            F.count_if(is_equal).alias("equal"),
            F.sum("good_units").alias("stored_good"),
        )
    )
    status = (
        F.when(F.isnull("stored"), "missing")
        .when(F.col("stored") == F.col("equal"), "equal")
        .otherwise("different")
    )
    return latest.join(fact_stats, "record_id", "left").select(
        *business_key,
        "record_id",
        null_to_zero("stored").alias("stored_facts"),
        null_to_zero("equal").alias("equal_facts"),
        status.alias("status"),
        (F.col("source_good_units") - null_to_zero("stored_good")).alias(
            "good_units_change"
        ),
    )


def _bare(text: ColumnOrName) -> Column:
    return F.regexp_replace(F.lower(text), "[^a-z0-9]", "")
