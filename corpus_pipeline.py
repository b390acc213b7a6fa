"""Pipeline that transforms raw documents into packed training sequences.

Run it with ``spark-submit corpus_pipeline.py TABLES_DIR OUTPUT``, or call :func:`run`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from spendlake.llm import stages
from spendlake.llm.corpus import read_corpus_table
from spendlake.session import build_session
from spendlake.sources.scratch import (
    release_shuffle_files,
    create_scratch_folder,
    scratch_scope,
)

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.drop_repeated_lines),
    ("jaccard_join", stages.drop_near_duplicates),
    ("domain_mixing", stages.mix_domains),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``, and return the sequences.

    Each stage is checkpointed as Parquet in a subdirectory named after it, under ``output_dir``
    or a new scratch directory, so completed stages are not recomputed after executor loss.
    """
    root = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        release_shuffle_files(spark)
        docs = spark.read.parquet(f"{root}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Prepare a text corpus for training.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
