"""SCD Type 2 history of machine attributes, which the machine dimension does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.dates import parse_iso_date
from shiftledger.functions.records import has_machine_attributes
from shiftledger.schema import MACHINE_ATTRIBUTES


def build_machine_attribute_history(records: DataFrame) -> DataFrame:
    """Return one row per machine and range of production days with unchanged attributes.

    Each day uses the attributes of its latest record, so a late correction applies to its own
    production date. ``valid_to`` is exclusive, and null for the current version.
    """
    daily_df = (
        records.withColumn("full_date", parse_iso_date())
        .filter(has_machine_attributes() & F.isnotnull("full_date"))
        .groupBy("machine_id", "full_date")
        .agg(F.max_by(F.struct(*MACHINE_ATTRIBUTES), "record_id").alias("attributes"))
    )
    date_window = Window.partitionBy("machine_id").orderBy("full_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_df = daily_df.withColumns(
        {
            "is_change": ~F.col("attributes").eqNullSafe(
                F.lag("attributes").over(date_window)
            ),
            "earlier_days": F.row_number().over(date_window) - 1,
            "all_days": F.count("*").over(unbounded_window),
        }
    )
    next_version_offset = F.coalesce(
        F.lead("earlier_days").over(date_window), "all_days"
    )
    return flagged_df.filter("is_change").select(
        "machine_id",
        F.row_number().over(date_window).alias("version_no"),
        "attributes.*",
        F.col("full_date").alias("valid_from"),
        F.lead("full_date").over(date_window).alias("valid_to"),
        (next_version_offset - F.col("earlier_days")).alias("days_seen"),
    )
