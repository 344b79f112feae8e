"""Tests for CSV export parsing against Python's csv module, and for export profiling."""

import csv
import re

import pytest

from shiftledger.functions.csv_fields import HEADERS, NULL_MARKERS
from shiftledger.operators.staging import materialize
from shiftledger.quality.export_profile import profile_columns, profile_staged
from shiftledger.schema import CORE_FIELDS, EXPORTS
from shiftledger.session import changed_settings
from shiftledger.sources.exports import scan_csv, parse_deliveries
from shiftledger.sources.tables import read_table
from tests.awkward_plant import generate_edge_case_tables
from tests.support import assert_same_rows, make_df, measure_shuffle_rows, values


def cast_cell(cell, sql_type):
    if cell is None or cell in NULL_MARKERS:
        return None
    if sql_type == "STRING":
        return cell
    if not re.fullmatch(r"-?[0-9]+(\.0)?", cell):
        return None
    number = int(cell.removesuffix(".0"))
    return number if -(2**31) <= number < 2**31 else None


def parse_exports_in_python(texts):
    rows = []
    for file_id, text in enumerate(texts, start=1):
        lines = re.split(r"\r?\n", text.removeprefix("\N{BYTE ORDER MARK}"))
        for row_no, cells in enumerate(csv.DictReader(filter(None, lines)), start=1):
            fields = (
                cast_cell(cells.get(HEADERS[name]), sql_type)
                for name, sql_type in CORE_FIELDS.items()
            )
            rows.append((file_id, row_no, *fields))
    return rows


def parse_exports_in_spark(spark, texts, **options):
    files = [{"file_id": n, "csv_text": text} for n, text in enumerate(texts, start=1)]
    return parse_deliveries(make_df(spark, EXPORTS, files), **options)


@pytest.fixture(scope="module")
def texts():
    return [export["csv_text"] for export in generate_edge_case_tables(seed=2)[EXPORTS]]


def test_row_numbers_are_preserved_across_chunks(spark, texts):
    parsed_df = parse_exports_in_spark(spark, texts, lines_per_chunk=4)
    assert_same_rows(
        values(parsed_df, "file_id", "row_no", *CORE_FIELDS),
        parse_exports_in_python(texts),
    )


def test_row_numbers_are_preserved_across_file_splits(
    spark, texts, tmp_path, as_if_large
):
    non_blank_texts = [text for text in texts if text.strip()]
    for index, text in enumerate(non_blank_texts):
        (tmp_path / f"area {index:02}.csv").write_bytes(text.encode())
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        scanned_rows = values(
            scan_csv(spark, str(tmp_path)), "file_id", "row_no", *CORE_FIELDS
        )
    assert_same_rows(scanned_rows, parse_exports_in_python(non_blank_texts))


def test_long_quoted_field_is_not_truncated(spark):
    name = 'a "quoted", part ' * 20_000
    text = 'Machine_Name,Good_Units\n"' + name.replace('"', '""') + '",-2147483648\n'
    assert values(
        parse_exports_in_spark(spark, [text]), "machine_name", "good_units"
    ) == [(name, -(2**31))]


def test_unclosed_quote_does_not_affect_next_line(spark):
    # Synthetic export with one line truncated inside a quoted field.
    text = 'Machine_ID,Machine_Name\nM1,"Lathe, re\nM2,"Drill, front"\n'
    parsed_rows = values(
        parse_exports_in_spark(spark, [text]), "row_no", "machine_id", "machine_name"
    )
    assert len(parsed_rows) == 2 and parsed_rows[1] == (2, "M2", "Drill, front")


def test_small_files_are_parsed_without_shuffle(spark, plant_dir, capsys):
    parsed_df = parse_deliveries(read_table(spark, plant_dir, EXPORTS))
    assert parsed_df.collect()
    parsed_df.explain()
    final_plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert "Final Plan" in final_plan and "Exchange" not in final_plan


def test_profiles_include_columns_dropped_during_load(spark):
    header = [*HEADERS.values(), *(f"Extra_{n}" for n in range(7)), "Crew"]
    lines = [header, ["7"] * 21, ["7.0"] * 20 + ["N/A"]]
    text = "\n".join(map(",".join, lines))
    counts = values(
        profile_staged(parse_exports_in_spark(spark, [text])),
        "check_name",
        "column_name",
        "n",
    )
    assert {("columns", "*", 21), ("nulls", "Crew", 1), ("nulls", "*", 1)} <= set(
        counts
    )

    files = [{"file_id": 1, "csv_text": text}, {"file_id": 2, "csv_text": "Crew,Note"}]
    profile_df = profile_columns(make_df(spark, EXPORTS, files))
    assert values(
        profile_df.filter("column_name IN ('Crew', 'Extra_0', 'Planned_Time_Min')")
    ) == [
        ("(all)", "Crew", 2, 22, 1, 1, None),
        ("(all)", "Extra_0", 2, 22, 0, 2, None),
        ("(all)", "Planned_Time_Min", 2, 22, 0, 1, 2),
        ("1", "Crew", 2, 21, 1, 1, None),
        ("1", "Extra_0", 2, 21, 0, 2, None),
        ("1", "Planned_Time_Min", 2, 21, 0, 1, 2),
        ("2", "Crew", 0, 2, 0, 0, None),
    ]


def test_profiling_small_files_does_not_group_values_per_file(spark, monkeypatch):
    shuffle_row_counts = []

    def materialize_spy(df):
        shuffle_row_counts.extend(measure_shuffle_rows(df))
        return materialize(df)

    monkeypatch.setattr(
        "shiftledger.quality.export_profile.materialize", materialize_spy
    )
    text = "\n".join(["Good_Units", *map(str, range(600))])
    files_df = make_df(
        spark, EXPORTS, [{"file_id": n, "csv_text": text} for n in range(100)]
    )
    profile_df = profile_columns(files_df)
    assert set(values(profile_df, "records", "distinct_values", "out_of_range")) == {
        (600, 600, 99),
        (60_000, 600, 9_900),
    }
    assert 0 < max(shuffle_row_counts) < 30_000


@pytest.mark.parametrize("lines_per_chunk", [2, 2_000])
def test_distinct_values_are_counted_once_across_chunks_and_duplicate_files(
    spark, lines_per_chunk
):
    text = "\n".join(["Good_Units,Crew", *["7,", "7.0,NA", "501", "x,"] * 50])
    files = [
        {"file_id": file_id, "csv_text": text} for file_id in (1, 2, 2, None, None)
    ]
    assert values(profile_columns(make_df(spark, EXPORTS, files), lines_per_chunk)) == [
        ("(all)", "Crew", 1_000, 2, 1_000, 0, None),
        ("(all)", "Good_Units", 1_000, 2, 250, 2, 250),
        ("1", "Crew", 200, 2, 200, 0, None),
        ("1", "Good_Units", 200, 2, 50, 2, 50),
        ("2", "Crew", 400, 2, 400, 0, None),
        ("2", "Good_Units", 400, 2, 100, 2, 100),
        (None, "Crew", 400, None, 400, 0, None),
        (None, "Good_Units", 400, None, 100, 2, 100),
    ]
