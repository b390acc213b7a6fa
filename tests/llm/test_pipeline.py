"""Tests for each corpus pipeline stage's output and its handling of edge-case rows."""

import pytest

import corpus_pipeline
from spendlake.llm.corpus import CORPUS_TABLES
from spendlake.sources.tables import create_small_table
from tests.llm import test_jaccard_join, test_line_dedup, test_packing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    run_sql,
    load_sample_texts,
)

DOCUMENTS_SCHEMA = CORPUS_TABLES["documents"]


def test_each_stage_transforms_previous_stage_output(spark, data_dir, tmp_path):
    folder = data_dir / "sf0.01"
    sequences = corpus_pipeline.run(spark, str(folder), str(tmp_path)).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == list(DOCUMENTS_SCHEMA.items()) for df in stage_dfs)
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()
    filtered, line_deduped, near_deduped, mixed = (
        dict(sorted(df.select("doc_id", "text").collect())) for df in stage_dfs
    )

    assert len(filtered) >= 995
    cleaned = zip(
        filtered, test_line_dedup.brute_force_line_dedup(filtered.values(), 3)
    )
    assert line_deduped == {doc_id: text for doc_id, text in cleaned if text.strip()}

    shingle_sets = [
        test_jaccard_join.get_shingles(text, 5) for text in line_deduped.values()
    ]
    groups = test_jaccard_join.build_expected_rows(
        shingle_sets, test_jaccard_join.find_similar_pairs(shingle_sets, 80)
    )
    assert list(near_deduped) == [
        doc_id for i, doc_id in enumerate(line_deduped) if groups[i][2] == i
    ]
    assert len(near_deduped) < len(line_deduped)

    def retention_rate(condition):
        statement = f"SELECT doc_id FROM labels WHERE {condition}"
        labelled_ids = {doc_id for (doc_id,) in run_sql(folder, statement)}
        return len(labelled_ids & mixed.keys()) / len(
            labelled_ids & near_deduped.keys()
        )

    assert mixed.items() <= near_deduped.items()
    assert retention_rate("quality = 1 AND toxic = 0") > 0.95
    assert retention_rate("toxic = 1") < 0.25
    assert test_packing.reassemble_documents(sequences) == reference_token_ids(
        mixed.values(), 1
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    texts = EDGE_CASE_TEXTS + load_sample_texts(data_dir)[:10]
    rows = [
        (doc_id, text, "en" if doc_id % 3 else None, None, None)
        for doc_id, text in enumerate(texts)
    ]
    docs = create_small_table(spark, [*rows, *rows, (None,) * 5], DOCUMENTS_SCHEMA)
    docs = docs.selectExpr(
        "*", "1 AS score", "2 AS n_lines", "3 AS component_id", "4 AS document"
    )

    result = stage(spark, docs, str(data_dir / "sf0.001"))
    assert result.count() > 0
    assert name == "packing" or result.columns == docs.columns
    assert stage(spark, docs.limit(0), str(data_dir / "sf0.001")).isEmpty()
