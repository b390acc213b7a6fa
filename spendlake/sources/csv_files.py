"""Readers for CSV exports that parse each file using its own header.

Both readers return *records*: ``file_id``, a 1-based ``record_no`` in file order, and ``fields``,
a map of column name to string value. Empty fields are empty strings and missing trailing fields
are null. Duplicate column names resolve to the last occurrence, and extra fields are dropped.
An unterminated quote does not start a quoted field, so subsequent records are still read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.binding import bind_once
from spendlake.functions.csv_text import (
    has_unescaped_quote,
    ends_inside_quotes,
    header_line,
    record_lines,
    split_fields,
)
from spendlake.operators.keyed import salted_join, with_columns_evaluated_once
from spendlake.operators.ordered import BlockWindow, Lag, RunningMax, RunningSum
from spendlake.schemas import FACT_FIELDS, TRANSACTION_FIELDS, USER_FIELDS
from spendlake.sources.scratch import materialize
from spendlake.sources.unpacking import unpack_files

LARGE_FILE_BYTES = 64 * 2**20
"""Files above this size are read in parallel splits; smaller files are read by one task each."""

_RECORDS_PER_CHUNK = 500


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse records from a DataFrame with one file per row (``file_id`` and ``csv_text``)."""
    chunk_id = F.floor(F.col("record_no") / _RECORDS_PER_CHUNK)
    # Splitting into records is cheap. Repartition before parsing to avoid skew from large uploads.
    return _parse_lines(_split_whole_files(uploads).repartition("file_id", chunk_id))


def read_csv_folder(
    spark: SparkSession, folder: str, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Read records from a UTF-8 ``*.csv`` file or a folder of them. ``file_id`` is the path."""
    file_id = F.col("_metadata.file_path").alias("file_id")
    is_large = F.col("_metadata.file_size") > large_file_bytes

    small_files = spark.read.text(
        folder, wholetext=True, pathGlobFilter="*.csv"
    ).filter(~is_large)
    lines = _split_whole_files(
        small_files.select(file_id, F.col("value").alias("csv_text"))
    )

    large_files = spark.read.text(folder, lineSep="\n", pathGlobFilter="*.csv").filter(
        is_large
    )
    if not large_files.isEmpty():
        position = F.struct(
            "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
        )
        physical_lines = large_files.select(file_id, position.alias("place"), "value")
        lines = lines.unionByName(_merge_multiline_records(physical_lines))
    return _parse_lines(lines)


def write_csv_files(uploads: DataFrame, folder: str) -> None:
    """Write each upload, byte for byte, to ``<file_id>.csv`` in the folder."""
    file_name_expr = "file_id || '.csv' AS file_name"
    unpack_files(
        uploads.selectExpr(file_name_expr, "binary(csv_text) AS file_bytes"), folder
    )


def to_raw_transactions(records: DataFrame) -> DataFrame:
    """Extract the transaction fields as string columns, dropping unknown fields."""
    field_exprs = (
        f"try_element_at(fields, '{name}') AS {name}" for name in TRANSACTION_FIELDS
    )
    return records.selectExpr("file_id", "record_no", *field_exprs)


def validate_upload_schemas(uploads: DataFrame) -> DataFrame:
    """Report the user dimension and fact table columns missing from each upload.

    ``verdict`` is ``empty`` if the upload has no records. Otherwise it is ``ok``, ``partial`` or
    ``unusable`` when columns are missing for neither, one or both tables, respectively.
    """
    files = with_columns_evaluated_once(
        uploads, names=_header_names(header_line("csv_text"))
    ).select(
        "file_id",
        F.size(record_lines("csv_text")).cast("bigint").alias("records"),
        F.array_except(F.lit(list(USER_FIELDS)), "names").alias("missing_user"),
        F.array_except(F.lit(list(FACT_FIELDS)), "names").alias("missing_fact"),
    )
    verdict_expr = """
        CASE WHEN records = 0 THEN 'empty'
             WHEN size(missing_user) > 0 AND size(missing_fact) > 0 THEN 'unusable'
             WHEN size(missing_user) > 0 OR size(missing_fact) > 0 THEN 'partial'
             ELSE 'ok'
        END"""
    return files.withColumn("verdict", F.expr(verdict_expr))


def _header_names(line: Column) -> Column:
    return F.when(line == "", F.array()).otherwise(split_fields(line))


def _with_layout(files: DataFrame, header: Column) -> DataFrame:
    """Add the header's distinct column names (``names``) and each one's last index (``places``)."""
    names = F.expr("array_distinct(header)")
    indices = F.transform(
        names,
        lambda name: F.size("header") - F.array_position(F.reverse("header"), name),
    )
    with_header = with_columns_evaluated_once(files, header=_header_names(header))
    return with_columns_evaluated_once(
        with_header, names=names, places=indices.cast("array<int>")
    )


def _split_whole_files(files: DataFrame) -> DataFrame:
    lines = _with_layout(files, header_line("csv_text")).select(
        "file_id",
        "names",
        "places",
        F.posexplode(record_lines("csv_text")).alias("index", "line"),
    )
    return lines.selectExpr(
        "file_id", "index + 1L AS record_no", "names", "places", "line"
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    values = bind_once(
        split_fields(F.col("line")),
        lambda fields: F.transform("places", lambda index: F.get(fields, index)),
    )
    return lines.select(
        "file_id", "record_no", F.map_from_arrays("names", values).alias("fields")
    )


def _merge_multiline_records(physical_lines: DataFrame) -> DataFrame:
    """Reassemble records from lines read in parallel, allowing quoted fields to span lines.

    Whether a line ends inside quotes depends on all preceding lines. However, each line either
    *resets* the quote state to a known value, *toggles* it or leaves it unchanged. The state after
    a line is therefore that of the last reset, inverted once per toggle since. No field is treated
    as open after the last line that could close one.
    """
    file_window = BlockWindow(key=["file_id"], order=["place"])
    transitions = physical_lines.withColumns(
        {
            "opens": ends_inside_quotes(F.col("value"), starts_inside=False),
            "stays_open": ends_inside_quotes(F.col("value"), starts_inside=True),
            "can_close": has_unescaped_quote(F.col("value")),
        }
    )
    transitions = materialize(transitions, "csv-lines")
    last_quote = F.expr("max(IF(can_close, place, NULL)) AS last_close")
    last_quotes = materialize(
        transitions.groupBy("file_id").agg(last_quote), "csv-last-quotes"
    )
    lines = file_window.split(transitions)
    lines = file_window.apply(
        lines, flips=RunningSum(F.expr("int(opens AND NOT stays_open)"))
    )
    state_reset = F.expr(
        "IF(opens = stays_open, struct(place, flips - int(opens) AS base), NULL)"
    )
    lines = file_window.apply(lines, settled=RunningMax(state_reset))
    lines = salted_join(lines, last_quotes, ["file_id"], "place")
    ends_open = F.expr(
        "IF(place < last_close, (flips - coalesce(settled.base, 0)) % 2 = 1, false)"
    )
    lines = materialize(lines.withColumn("ends_open", ends_open), "csv-lines")

    lines = file_window.apply(lines, continues=Lag(F.col("ends_open")))
    lines = lines.filter("continues IS NULL OR continues OR value NOT IN ('', '\\r')")
    starts_record = F.expr("int(continues <=> false)")
    records = (
        file_window.apply(lines, record_no=RunningSum(starts_record))
        .groupBy("file_id", "record_no")
        .agg(F.expr("sort_array(collect_list(struct(place, value))).value AS parts"))
        .withColumn("line", F.regexp_replace(F.array_join("parts", "\n"), r"\r\z", ""))
    )
    records = materialize(records.drop("parts"), "csv-records")
    layouts = _with_layout(records.filter("record_no = 0"), F.col("line"))
    layouts = layouts.select("file_id", "names", "places")
    return salted_join(
        records.filter("record_no > 0"), layouts, ["file_id"], "record_no"
    )
