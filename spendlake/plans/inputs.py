"""Shared inputs and output helpers for the built-in jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spendlake.classify.keywords import KeywordClassifier
from spendlake.classify.similarity import Prototypes
from spendlake.classify.taxonomy import Taxonomy
from spendlake.operators.cleaning import clean_transactions, get_loadable_rows
from spendlake.operators.files import filter_by_ledger
from spendlake.operators.star import Star, derive_star
from spendlake.schemas import FACT_FIELDS, SILVER
from spendlake.sources.filesystem import Folder
from spendlake.sources.scratch import materialize, create_scratch_folder
from spendlake.sources.table_set import replace_table
from spendlake.sources.tables import read_table, table_path


class Inputs:
    """Lazy access to a directory of input tables and the common datasets derived from them."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self._spark = spark
        self._tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return read_table(self._spark, self._tables_dir, name)

    def ledgered(self, df: DataFrame) -> DataFrame:
        """Filter to rows from files that ``file_ledger`` lists as processed."""
        return filter_by_ledger(df, self.table("file_ledger"), ledgered=True)

    @cached_property
    def bronze(self) -> DataFrame:
        """All raw ingested transactions."""
        return self.table("bronze_transactions")

    @cached_property
    def silver(self) -> DataFrame:
        """Bronze rows that pass cleaning, cast to their target types."""
        return clean_transactions(self.bronze)

    @cached_property
    def stored_silver(self) -> DataFrame:
        """Silver rows, materialized to avoid recomputing the cleaning step."""
        return materialize(self.silver.select(*SILVER), "silver")

    @cached_property
    def labelled_silver(self) -> DataFrame:
        """Materialized silver rows with their keyword ``labels``."""
        return materialize(
            self.classifier.label(self.silver).select(*SILVER, "labels"), "silver"
        )

    @cached_property
    def loadable(self) -> DataFrame:
        """Silver rows that are valid for loading into the warehouse."""
        return get_loadable_rows(self.silver)

    @cached_property
    def taxonomy(self) -> Taxonomy:
        """The current taxonomy, including prototypes if the table has them."""
        path = table_path(self._tables_dir, "taxonomy")
        return Taxonomy.from_table(self._spark.read.parquet(path))

    @cached_property
    def classifier(self) -> KeywordClassifier:
        """Keyword classifier for the current taxonomy."""
        return KeywordClassifier(self.taxonomy)

    @cached_property
    def next_classifier(self) -> KeywordClassifier:
        """Keyword classifier for the revised taxonomy in ``taxonomy_next``."""
        return KeywordClassifier(Taxonomy.from_table(self.table("taxonomy_next")))

    @cached_property
    def prototypes(self) -> Prototypes:
        """Stored prototype vectors for the current taxonomy."""
        return Prototypes.from_taxonomy(self.taxonomy)

    @cached_property
    def star(self) -> Star:
        """Gold tables as lazy views over bronze, for jobs that only need a few of them."""
        return derive_star(self.loadable, lambda df: self.classifier.label(df))

    @cached_property
    def category_star(self) -> Star:
        """Gold tables except ``dim_user``, built on a materialized projection of labelled rows."""
        fields = (name for name in FACT_FIELDS if name != "description")
        labelled_df = self.classifier.label(self.loadable).select(
            "arrival_seq", *fields, "labels"
        )
        star = derive_star(materialize(labelled_df, "labelled"))
        return star.with_stored("dim_payment", "dim_category")

    @cached_property
    def payment_star(self) -> Star:
        """Gold tables that need no labels, built on materialized rows without transaction text."""
        df = self.loadable.select(*SILVER).drop(
            "description", "merchant", "source_file"
        )
        return derive_star(materialize(df, "loadable")).with_stored("dim_payment")


def resolve_output_root(spark: SparkSession, output: str | None) -> str:
    """Return the job's output directory: ``output`` if set, otherwise a new scratch folder."""
    return output.rstrip("/") if output else create_scratch_folder(spark, "job")


def next_version_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the output path ``<name>/v<N>``, where N is the highest existing version plus one."""
    folder = Folder(spark, f"{resolve_output_root(spark, output)}/{name}")
    versions = (int(version.removeprefix("v")) for version in folder.matches("v[0-9]*"))
    return f"{folder.uri}/v{max(versions, default=0) + 1}"


def write_result(df: DataFrame, table: str, output: str | None) -> DataFrame:
    """Overwrite the output table with a job's result and read it back."""
    return replace_table(df, resolve_output_root(df.sparkSession, output), table)
