"""Sizes, previews and catalogs of the lake's tables, for validating a completed run."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.json_text import encode_object
from spendlake.operators.keyed import top_n, union_all
from spendlake.operators.star import Star
from spendlake.schemas import GOLD_TABLES
from spendlake.session import run_concurrently
from spendlake.sources.tables import create_empty_table, create_small_table, table_path

log = logging.getLogger(__name__)

TableLoaders = Mapping[str, Callable[[], DataFrame]]
"""Maps each table name to a function that loads the table and may raise."""

_TABLE_SIZES_SCHEMA = {
    "layer": "string",
    "table_name": "string",
    "row_count": "bigint",
    "bronze_files": "bigint",
    "problem": "string",
}
_COMPLETENESS_SCHEMA = {
    "column_name": "string",
    "filled_rows": "bigint",
    "empty_rows": "bigint",
    "null_rows": "bigint",
}


def get_table_loaders(
    load_bronze: Callable[[], DataFrame],
    load_silver: Callable[[], DataFrame],
    star: Star,
) -> TableLoaders:
    """Return loaders for the lake's eight tables, in pipeline order."""
    gold_loaders = {name: partial(star.__getitem__, name) for name in GOLD_TABLES}
    return {"bronze": load_bronze, "silver": load_silver, **gold_loaders}


def get_table_sizes(spark: SparkSession, loaders: TableLoaders) -> DataFrame:
    """Return each table's row count, plus the file count for bronze.

    A missing or unreadable table gets null counts and an error message in ``problem``. The
    remaining tables are still reported.
    """

    def get_table_size(name: str) -> list:
        layer = "gold" if name in GOLD_TABLES else name
        file_count_expr = "count(DISTINCT source_file)" if name == "bronze" else "NULL"
        try:
            return [
                layer,
                name,
                *loaders[name]().selectExpr("count(*)", file_count_expr).first(),
                None,
            ]
        except (OSError, PySparkException, Py4JJavaError) as error:
            error_message = str(error).strip().partition("\n")[0]
            log.warning("Cannot read %s: %s", name, error_message)
            return [layer, name, None, None, error_message]

    sizes = run_concurrently(
        spark, {name: partial(get_table_size, name) for name in loaders}
    )
    return create_small_table(spark, list(sizes.values()), _TABLE_SIZES_SCHEMA)


def previews(loaders: TableLoaders, num_rows: int = 5) -> DataFrame:
    """Return a deterministic JSON preview of each table's first rows, ordered by key."""

    def preview_table(name: str, df: DataFrame) -> DataFrame:
        if name in GOLD_TABLES:
            keys = GOLD_TABLES[name].key
        else:
            keys = ("arrival_seq",)
            df = _get_earliest_rows(df, num_rows)
        return top_n(df, keys, num_rows, "row_no").select(
            F.lit(name).alias("table_name"),
            "row_no",
            F.concat_ws("|", *keys).alias("row_key"),
            encode_object(F.struct(*df.columns)).alias("row_json"),
        )

    return union_all(
        preview_table(name, load_table()) for name, load_table in loaders.items()
    )


def _get_earliest_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return a wide table's earliest rows, collecting their keys first to enable data skipping."""
    keys = df.select("arrival_seq").orderBy("arrival_seq").take(num_rows)
    return df.filter(F.col("arrival_seq").isin([key for [key] in keys]))


def build_column_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, data type, row count and null count of each column in each table."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        column_exprs = ", ".join(
            f"""struct({position} AS column_no, '{column}' AS column_name, '{dtype}' AS data_type,
                       count(*) AS row_count, count_if(`{column}` IS NULL) AS null_count)"""
            for position, (column, dtype) in enumerate(df.dtypes, start=1)
        )
        column_stats = df.selectExpr(f"array({column_exprs}) AS described")
        return column_stats.select(
            F.lit(name).alias("table_name"), F.inline("described")
        )

    return union_all(describe_table(name, df) for name, df in tables.items())


def profile_completeness(df: DataFrame) -> DataFrame:
    """Count the non-empty, empty and null values in each string column."""
    if not df.columns:
        return create_empty_table(df.sparkSession, _COMPLETENESS_SCHEMA)
    # Column names come from the data and may contain any character, so use positional aliases.
    aliased = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    count_exprs = ", ".join(
        f"struct(count_if({c} != ''), count_if({c} = ''), count_if({c} IS NULL))"
        for c in aliased.columns
    )
    return (
        aliased.selectExpr(f"array({count_exprs}) AS counts")
        .selectExpr("posexplode(counts) AS (place, fill)")
        .select(F.get(F.lit(df.columns), "place"), "fill.*")
        .toDF(*_COMPLETENESS_SCHEMA)
    )


def compare_snapshots(
    spark: SparkSession, snapshot_dirs: Sequence[str], table: str
) -> DataFrame:
    """Compare successive snapshots of a gold table, reading each as plain Parquet.

    Returns one row per ``export_no``, starting at 1, with its ``path``, ``column_names``,
    ``row_count`` and the number of keys added and removed since the previous snapshot.
    """
    keys = GOLD_TABLES[table].key
    metadata_rows = []
    key_dfs = []
    for export_no, snapshot_dir in enumerate(snapshot_dirs, start=1):
        df = spark.read.parquet(table_path(snapshot_dir, table))
        metadata_rows.append(
            [export_no, table, table_path(snapshot_dir, table), df.columns]
        )
        key_dfs.append(df.select(*keys, F.lit(export_no).alias("seen_in")))

    counts_by_snapshot = F.array(
        *(F.count_if(F.col("seen_in") == i) for i in range(len(snapshot_dirs) + 1))
    )
    diff_stats = (
        union_all(key_dfs)
        .groupBy(*keys)
        .agg(counts_by_snapshot.alias("copies"))
        .selectExpr(
            "copies", f"explode(sequence(1, {len(snapshot_dirs)})) AS export_no"
        )
        .selectExpr(
            "export_no", "copies[export_no] AS now", "copies[export_no - 1] AS before"
        )
        .groupBy("export_no")
        .agg(
            F.expr("sum(now) AS row_count"),
            F.expr("count_if(now > 0 AND before = 0) AS added_keys"),
            F.expr("count_if(now = 0 AND before > 0) AS removed_keys"),
        )
    )
    metadata_schema = {
        "table_name": "string",
        "path": "string",
        "column_names": "array<string>",
    }
    snapshots = create_small_table(
        spark, metadata_rows, {"export_no": "int", **metadata_schema}
    )
    return snapshots.join(diff_stats, "export_no", "left").fillna(0)
