"""Byte-level encoding against the tokenizer library, and exact round trips."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import byte_bpe

# Made up for the tests: bits of text that pieces begin or end with.
BITS = [*"ab.!1é日²\n\t\0\x1c\x85 ​　", " ", "  ", "'s", "'ll", "the", "Qx", "\r\n", "😀", "ab" * 40]


@pytest.fixture(scope="module")
def library():
    import tiktoken

    ranks = byte_bpe.read_ranks(byte_bpe.rank_file())
    return tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=ranks, special_tokens={})


def made_up_texts(seed, n, longest):
    draw = np.random.default_rng(seed)
    return ["".join(draw.choice(BITS, draw.integers(0, longest))) for _ in range(n)]


def test_encoding_equals_the_library(library):
    encoder = byte_bpe.PieceEncoder(byte_bpe.rank_file(), byte_bpe.PIECES)
    texts = [*made_up_texts(1, 3000, 14), *made_up_texts(2, 50, 2000), "a" * 3000, "xyzzy" * 999, None, ""]
    for _ in range(2):  # the second time from memory
        assert encoder.encode(texts).to_pylist() == [library.encode_ordinary(t or "") for t in texts]


def test_forgotten_words_are_encoded_alike(library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_RUNS", 5)
    encoder = byte_bpe.PieceEncoder(byte_bpe.rank_file(), byte_bpe.PIECES)
    for text in made_up_texts(3, 300, 12):
        assert encoder.encode([text]).to_pylist() == [library.encode_ordinary(text)]


def test_tables_with_odd_rows(spark, library, sf0001):
    rows = [(1, None), (1, ""), (None, " x"), (2, "x" * 100_000), (2, "<|endoftext|> é")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    docs = docs.union(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text"))
    ranks = byte_bpe.rank_file()
    for part in (docs, docs.limit(0)):
        coded = part.withColumn("ids", byte_bpe.encode(F.col("text"), ranks))
        for r in coded.withColumn("back", byte_bpe.decode(F.col("ids"), ranks)).collect():
            assert r.ids == library.encode_ordinary(r.text or "")
            assert r.back == (r.text or "").encode()
