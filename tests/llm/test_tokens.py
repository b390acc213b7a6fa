"""Tests for tokenization, perfect hashing and the token store."""

import json
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from spendlake.llm import recipe, word_cache
from spendlake.llm.arrays import TextBytes
from spendlake.llm.perfect_hash import PerfectHash
from spendlake.llm.token_store import TokenStore
from spendlake.llm.tokens import DocumentEncoder, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    documents,
    reference_token_ids,
    load_sample_texts,
    unpack_ids,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\u00a0\u0085\u2003\u3000'saZ1.@[éж日×÷ÿł",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(spark):
    return recipe.load_document_encoder(spark, end_id=2)


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


def test_splitting_at_word_boundaries_matches_full_text_tokenization(encoder):
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice(EDGE_CASE_FRAGMENTS, rng.integers(12)))
        for _ in range(20_000)
    ]
    assert encode_to_lists(encoder, texts) == reference_token_ids(texts, 2)


def test_all_two_byte_characters_match_full_text_tokenization(encoder):
    texts = [f"a{c}b {c}{c}, {c}\n{c}e.\n{c} {c}'s" for c in map(chr, range(0x800))]
    assert encode_to_lists(encoder, texts) == reference_token_ids(texts, 2)


@pytest.mark.parametrize(
    "text", EDGE_CASE_TEXTS + ["a", "ab", "a\nb"], ids=lambda text: repr(text)[:12]
)
def test_encodes_single_text_batch(encoder, text):
    assert encode_to_lists(encoder, [text]) == reference_token_ids([text], 2)


@pytest.mark.parametrize(
    "added, options",
    [
        (["ell"], {}),
        ([AddedToken("he!", lstrip=True)], {}),
        ([], {"ignore_merges": True}),
    ],
)
def test_vocabularies_that_disable_fast_path_match_reference(added, options):
    config = json.loads(tokenizer_file(recipe.VOCABULARY_FILE).read_text())
    config["model"].update(options)
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    reference_tokenizer.add_tokens(added)
    text = "hello fellow\nhe! said he! well"

    caching_tokenizer = word_cache.WordCachingTokenizer(reference_tokenizer.to_str())

    assert (
        caching_tokenizer.encode(TextBytes.of(pa.array([text])))[0].tolist()
        == reference_tokenizer.encode(text).ids
    )


def test_full_word_cache_does_not_change_token_ids(encoder, data_dir, monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_CACHED_WORDS", 50)
    texts = load_sample_texts(data_dir)[:40]
    assert [
        encode_to_lists(encoder, [text])[0] for text in texts
    ] == reference_token_ids(texts, 2)


def test_other_tokenizer_type_falls_back_to_full_text_tokenization(spark):
    word_bpe_encoder = DocumentEncoder.from_file(
        spark, tokenizer_file("word_bpe_49k.json"), 7
    )
    assert encode_to_lists(word_bpe_encoder, EDGE_CASE_TEXTS) == reference_token_ids(
        EDGE_CASE_TEXTS, 7, "word_bpe_49k.json"
    )


@settings(deadline=None, database=None, max_examples=50)
@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=300))
def test_perfect_hash_is_minimal_and_collision_free(keys):
    keys = np.array(list(keys), np.int64)
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(len(keys)))


def test_perfect_hash_uses_under_four_bits_per_key():
    assert PerfectHash.of(np.arange(100_000)).bits.nbytes * 8 < 4 * 100_000


def test_store_round_trips_every_document(
    spark, encoder, data_dir, tmp_path, many_partitions
):
    texts = EDGE_CASE_TEXTS + load_sample_texts(data_dir)
    keys = [i**7 - 500 for i in range(len(texts))]
    expected = reference_token_ids(texts, 2)
    docs = create_documents_df(spark, list(zip(keys, texts))).selectExpr(
        "*", "1 AS part", "2 AS start"
    )
    TokenStore.write(docs, encoder, str(tmp_path), keys_per_part=2)

    store = TokenStore.open(spark, str(tmp_path))
    stored = collect_by_id(store.fetch(docs.union(docs)))
    assert [unpack_ids(stored[key].ids) for key in keys] == expected
    assert [stored[key].start for key in keys] == [
        0,
        *accumulate(map(len, expected[:-1])),
    ]
    assert [store.get(key).tolist() for key in keys] == expected

    shards = [np.fromfile(path, "<u2") for path in sorted(tmp_path.glob("shard-*.ids"))]
    assert len(shards) > 1
    assert np.concatenate(shards).tolist() == [
        token_id for ids in expected for token_id in ids
    ]

    subset = collect_by_id(store.fetch(docs.filter("doc_id % 3 = 0")))
    assert subset == {key: row for key, row in stored.items() if key % 3 == 0}


def test_store_handles_missing_null_and_duplicate_keys(spark, encoder, tmp_path):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "b"), (1, "b"), (None, "c"), (5, None)]
    )
    store = TokenStore.write(docs, encoder, str(tmp_path))

    lookup_keys = spark.range(2000).toDF("doc_id").union(docs.select("doc_id"))
    actual = {
        key: unpack_ids(row.ids)
        for key, row in collect_by_id(store.fetch(lookup_keys)).items()
    }
    assert actual == dict(zip([1, 5], reference_token_ids(["b", ""], 2)))
    with pytest.raises(KeyError):
        store.get(2)
    with pytest.raises(FileExistsError):
        TokenStore.write(docs, encoder, str(tmp_path))


def test_token_ids_exceeding_uint16_are_stored_in_four_bytes(spark, tmp_path):
    large_id_encoder = recipe.load_document_encoder(spark, end_id=70_000)
    store = TokenStore.write(
        documents(spark, ["hello"]), large_id_encoder, str(tmp_path)
    )
    assert [store.get(0).tolist()] == reference_token_ids(["hello"], 70_000)


def test_empty_store_returns_no_rows(spark, encoder, tmp_path):
    store = TokenStore.write(documents(spark, []), encoder, str(tmp_path))
    assert store.fetch(documents(spark, ["a"])).isEmpty()
