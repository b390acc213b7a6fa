"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random

import duckdb
import numpy as np
from tokenizers import Tokenizer

from spendlake.llm import recipe
from spendlake.llm.corpus import CORPUS_TABLES
from spendlake.llm.tokens import PACKED_ID_DTYPE, tokenizer_file
from spendlake.sources.tables import create_small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "one",
    "12345 !!! 678",
    "Tabs\tand\x0bvertical\x0cspace\r\nend  ",
    "naïve café — Ünïcödé 日本語のテキスト 🙂 привет мир",
    "no\u00a0break \u2003 em space\u0085 next line \u00a0 \u00a0x",
    "it's <|endoftext|> they'll   go <|endoftext|>",
    "nul \x00 byte\x00",
    "x" * 5000,
    "ab " * 3000,
]


def generate_text(seed, num_words):
    """Generate random words from a vocabulary large enough to make accidental overlap unlikely."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6):x}" for _ in range(num_words))


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"e{seed}x{index}"
    return " ".join(words)


def create_documents_df(spark, rows):
    return create_small_table(
        spark, rows, {"doc_id": "bigint", "text": "string"}
    ).repartition(3)


def documents(spark, texts):
    """Create a multi-partition DataFrame of ``texts`` with sequential ids starting at 0."""
    return create_documents_df(spark, list(enumerate(texts)))


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def run_sql(tables_dir, statement):
    connection = duckdb.connect()
    for name in CORPUS_TABLES:
        connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
    return connection.execute(statement).fetchall()


def load_sample_texts(data_dir):
    rows = run_sql(data_dir / "sf0.001", "SELECT text FROM documents ORDER BY doc_id")
    return [text for (text,) in rows]


def reference_token_ids(texts, end_id, vocabulary=recipe.VOCABULARY_FILE):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(vocabulary)))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def unpack_ids(packed_ids):
    return np.frombuffer(packed_ids, PACKED_ID_DTYPE).tolist()
