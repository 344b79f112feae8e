"""Field parsing for the plant's CSV exports.

Spark's CSV reader applies one column order to every file that it reads. Column order varies between
exports, so lines are split here and fields are mapped using each file's own header.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each core field to its CSV header.
HEADERS = {
    "prod_date": "Date",
    "machine_id": "Machine_ID",
    "machine_name": "Machine_Name",
    "machine_type": "Machine_Type",
    "theoretical_max_output": "Theoretical_Max_Output",
    "shift_name": "Shift",
    "planned_time_min": "Planned_Time_Min",
    "run_time_min": "Run_Time_Min",
    "downtime_min": "Downtime_Min",
    "downtime_reason": "Downtime_Reason",
    "actual_output_units": "Actual_Output_Units",
    "good_units": "Good_Units",
    "defective_units": "Defective_Units",
}

# Strings that spreadsheets and DataFrame libraries write for a missing value.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# One field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_INTEGER_PATTERN = r"\A-?[0-9]+(\.0)?\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Lines without quotes skip the field regex."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def header_positions(headers: Column) -> Column:
    """Return each core field's zero-based index in ``headers``, or -1 if it is missing."""
    core_headers = _string_array_literal(HEADERS.values())
    return F.transform(
        core_headers, lambda name: (F.array_position(headers, name) - 1).cast("int")
    )


def extra_header_positions(headers: Column) -> Column:
    """Return the indexes of headers that do not match a core field."""
    core_headers = _string_array_literal(HEADERS.values())
    positions = F.transform(
        headers, lambda name, i: F.when(~F.array_contains(core_headers, name), i)
    )
    return F.array_compact(positions)


def parse_field(field: Column, sql_type: str) -> Column:
    """Parse a field as a string or a 32-bit integer; null if it is missing or invalid."""
    if sql_type == "INT":
        return F.when(
            field.rlike(_INTEGER_PATTERN),
            F.substring_index(field, ".", 1).try_cast("int"),
        )
    return F.when(~F.array_contains(_string_array_literal(NULL_MARKERS), field), field)


def _string_array_literal(values: Iterable[str]) -> Column:
    """Build an array of single-line strings from one literal to avoid a JVM call per element."""
    return F.split(F.lit("\n".join(values)), "\n")


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
