"""Tests for the predefined queries on the sample tables."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest

from spendlake.llm import queries, queries_sql
from tests.llm import test_jaccard_join, test_substring_dedup
from tests.llm.support import (
    collect_by_id,
    reference_token_ids,
    run_sql,
    load_sample_texts,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_top_k, queries_sql.EXACT_TOP_K),
        (queries.line_dedup, queries_sql.LINE_DEDUP),
    ],
    ids=["exact_top_k", "line_dedup"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert to_multiset(query(spark, folder)) == to_multiset(run_sql(folder, statement))


def test_token_store_digests(spark, folder, data_dir):
    ids = reference_token_ids(load_sample_texts(data_dir), end_id=2)
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(range(len(ids)), offsets, map(len, ids), map(crc32, ids))
    assert sorted(queries.token_store(spark, folder).collect()) == list(expected)


def test_packing_digests(spark, folder, data_dir):
    ids = reference_token_ids(load_sample_texts(data_dir), end_id=1)
    pieces = queries.harmonic_packing(spark, folder).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids))
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_substring_dedup_digests(spark, folder, data_dir):
    reference_rows = test_substring_dedup.brute_force_substring_dedup(
        load_sample_texts(data_dir), 100
    ).values()
    assert sorted(queries.substring_dedup(spark, folder).collect()) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_rows
    ]


def test_jaccard_join_groups(spark, folder, data_dir):
    shingle_sets = [
        test_jaccard_join.get_shingles(text, 4) for text in load_sample_texts(data_dir)
    ]
    expected = test_jaccard_join.build_expected_rows(
        shingle_sets, test_jaccard_join.find_similar_pairs(shingle_sets, 85)
    )
    assert collect_by_id(queries.jaccard_join(spark, folder)) == expected


def test_url_filter_returns_verdict_for_every_page(spark, folder):
    pattern = r"example\.org/(es/|en/1)|\.com/de/"
    statement = f"SELECT page_id, IF(regexp_matches(url, '{pattern}'), 'block', 'allow') FROM pages"
    verdicts = queries.url_filter(spark, folder).select("page_id", "verdict")
    assert to_multiset(verdicts) == to_multiset(run_sql(folder, statement))
