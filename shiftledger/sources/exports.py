"""Parse CSV exports into typed shift records, mapping columns by header and preserving row order.

The input is either CSV files in storage or a deliveries table with one file's contents per row. In
both cases the output has ``file_id``, ``file_name``, ``row_no`` and the core fields, plus
``other_fields`` with the name and value of each extra column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.functions import csv_fields
from shiftledger.functions.columns import is_true
from shiftledger.operators.joins import broadcast_if_small
from shiftledger.operators.ordering import with_running_totals
from shiftledger.operators.staging import materialize
from shiftledger.schema import CORE_FIELDS, EXPORTS

LINES_PER_CHUNK = 2_000

_TYPICAL_LINE_BYTES = 150
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a deliveries table if the path ends in ``.parquet``, otherwise from CSV."""
    if path.rstrip("/").endswith(".parquet"):
        return parse_deliveries(spark.read.schema(EXPORTS.read_schema).parquet(path))
    return scan_csv(spark, path)


def chunk_deliveries(
    deliveries: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Split deliveries into one row per ``chunk`` of data lines, with ``chunk_no`` and ``header``.

    A small file yields a single chunk, even if it has no records, and is not shuffled. Only large
    files are split and repartitioned, to avoid straggler tasks.
    """
    is_large = is_true(
        F.octet_length("csv_text") > lines_per_chunk * _TYPICAL_LINE_BYTES
    )
    small_df = _with_lines(deliveries.filter(~is_large))
    large_df = _with_lines(deliveries.filter(is_large))
    unsplit_df = small_df.withColumns(
        {"chunk_no": F.lit(0), "chunk": F.slice("lines", 2, F.size("lines"))}
    )

    chunk_starts = F.sequence(
        F.lit(2), F.greatest(F.size("lines"), F.lit(2)), F.lit(lines_per_chunk)
    )
    chunks = F.transform(
        chunk_starts, lambda start: F.slice("lines", start, lines_per_chunk)
    )
    chunked_df = large_df.select("*", F.posexplode(chunks).alias("chunk_no", "chunk"))
    return unsplit_df.drop("lines").union(
        chunked_df.drop("lines").repartition("file_id", "chunk_no")
    )


def parse_delivery_lines(
    deliveries: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Explode deliveries into one row per record, with ``row_no``, ``fields`` and ``header``.

    A delivery with no records yields a single row with a null ``row_no``.
    """
    chunks = chunk_deliveries(deliveries, lines_per_chunk)
    lines = chunks.select("*", F.posexplode_outer("chunk").alias("line_no", "line"))
    row_no = F.col("chunk_no").cast("bigint") * lines_per_chunk + F.col("line_no") + 1
    return _with_fields(
        lines.withColumn("row_no", row_no).drop("chunk", "chunk_no", "line_no")
    )


def parse_deliveries(
    deliveries: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Parse a deliveries table into typed records."""
    return _parse_records(parse_delivery_lines(deliveries, lines_per_chunk))


def parse_core_fields() -> list[Column]:
    """Return typed core field columns for ``parse_delivery_lines`` output, mapped by header."""
    return [
        csv_fields.parse_field(
            F.get("fields", F.get("positions", index)), sql_type
        ).alias(name)
        for index, (name, sql_type) in enumerate(CORE_FIELDS.items())
    ]


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a CSV file, directory or glob, assigning ``file_id`` in file name order.

    Files are read in blocks, so there is no limit on file size. Only one summary row per block is
    shuffled to determine the file's header and the block's starting row number.
    """
    lines = _materialize_lines(spark, path)
    joined_df = lines.join(
        broadcast_if_small(_compute_block_layout(lines)), ["file_name", "block_start"]
    )
    numbered_df = joined_df.withColumn("row_no", F.col("line_id") + F.col("row_offset"))
    return _parse_records(_with_fields(numbered_df))


def _materialize_lines(spark: SparkSession, path: str) -> DataFrame:
    """Materialize the non-empty lines, with IDs that are consecutive within each file block."""
    text = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line"),
    )
    non_empty_df = lines.filter(F.col("line") != "")
    return materialize(
        non_empty_df.withColumn("line_id", F.monotonically_increasing_id())
    )


def _compute_block_layout(lines: DataFrame) -> DataFrame:
    """Compute each block's file ID, header and offset from ``line_id`` to ``row_no``."""
    blocks = lines.groupBy("file_name", "block_start").agg(
        F.count("*").alias("line_count"),
        F.min("line_id").alias("first_id"),
        F.min_by("line", "line_id").alias("first_line"),
    )
    file_window = Window.partitionBy("file_name").orderBy("block_start")
    preceding_line_count = F.sum("line_count").over(file_window) - F.col("line_count")
    offsets_df = blocks.select(
        "file_name",
        "block_start",
        (F.row_number().over(file_window) == 1).alias("opens_file"),
        (preceding_line_count - F.col("first_id")).alias("row_offset"),
        F.first("first_line").over(file_window).alias("header_line"),
    )
    numbered_df = with_running_totals(
        offsets_df,
        ["file_name", "block_start"],
        file_id=F.col("opens_file").cast("int"),
    )
    return materialize(_parse_header(numbered_df))


def _with_lines(deliveries: DataFrame) -> DataFrame:
    """Replace ``csv_text`` with its non-empty ``lines`` and parse the first line as the header."""
    text = F.col("csv_text")
    text = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    lines = F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )
    split_df = deliveries.withColumn("lines", lines).drop("csv_text")
    return _parse_header(split_df.withColumn("header_line", F.get("lines", 0)))


def _parse_header(df: DataFrame) -> DataFrame:
    """Replace ``header_line`` with ``header`` and the positions of the core and extra fields."""
    column_names = F.coalesce(csv_fields.split_fields(F.col("header_line")), F.array())
    positions = {
        "positions": csv_fields.header_positions(F.col("header")),
        "other_positions": csv_fields.extra_header_positions(F.col("header")),
    }
    return (
        df.withColumn("header", column_names).withColumns(positions).drop("header_line")
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", csv_fields.split_fields(F.col("line"))).drop(
        "line"
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    def parse_extra_field(position: Column) -> Column:
        value = csv_fields.parse_field(F.get("fields", position), "STRING")
        return F.struct(F.get("header", position).alias("name"), value.alias("value"))

    extra_fields = F.transform("other_positions", parse_extra_field).alias(
        "other_fields"
    )
    records = lines.filter(F.col("row_no") > 0)
    column_count = F.size("header").alias("header_columns")
    return records.select(
        "file_id",
        "file_name",
        "row_no",
        column_count,
        *parse_core_fields(),
        extra_fields,
    )
