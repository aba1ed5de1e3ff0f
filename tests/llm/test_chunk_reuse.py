"""Chunked byte-level BPE against the tokenizer library that the vocabulary file was made for."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wearcast.llm import chunk_reuse

PATH = os.path.join(os.environ["TOKENIZER_DIR"], chunk_reuse.DEFAULT_VOCABULARY)
LIBRARY = Tokenizer.from_file(PATH)
with open(PATH, "rb") as file:
    VOCABULARY = chunk_reuse.Vocabulary(file.read())
PASSAGE = "It's a passage that many documents share;\n\n  they've copied it, 'round 1234 times — déjà vu!  "


def ids(text):
    return LIBRARY.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["'", "re", "ll", " ", "  ", "\n", "\t", "a", "Word", "12", ".", " ", " ", "é",
                                 "日本", "🙂", "\x1f", "\x85", "<|endoftext|>", "<|endof", "the quick", PASSAGE])),
       st.integers(1, 9))
def test_any_borders_give_the_same_ids(parts, step):
    text = "".join(parts)
    data = text.encode()
    starts = [i for i in range(1, len(data)) if data[i] & 0xC0 != 0x80]
    assert chunk_reuse.Encoder(VOCABULARY).encode(data, starts[::step]).tolist() == ids(text)


def test_shared_passages_are_encoded_once():
    encoder, shared = chunk_reuse.Encoder(VOCABULARY), " ".join(f"shared{i * i}" for i in range(4000))
    for i in range(50):
        data = f"{'own words ' * i}{shared} end {i}".encode()
        borders = chunk_reuse.chunk_borders(np.frombuffer(data, np.uint8)).tolist()
        assert encoder.encode(data, borders).tolist() == ids(data.decode())
    assert encoder.encoded < 3 * len(shared)


def test_table_is_emptied_when_full(monkeypatch):
    monkeypatch.setattr(chunk_reuse, "TABLE_BYTES", 2000)
    encoder = chunk_reuse.Encoder(VOCABULARY)
    for i in range(30):
        data = " ".join(f"{i}word{j}" for j in range(300)).encode()
        borders = chunk_reuse.chunk_borders(np.frombuffer(data, np.uint8)).tolist()
        assert encoder.encode(data, borders).tolist() == ids(data.decode())
        assert sum(map(len, encoder.chunks)) <= 2000 + chunk_reuse.LONGEST_KEPT


@pytest.fixture(scope="module")
def vocabulary(spark):
    return chunk_reuse.shared_vocabulary(spark.range(1), PATH)


def round_trip(docs, vocabulary):
    rows = docs.withColumn("ids", chunk_reuse.encode(F.col("text"), vocabulary))
    for row in rows.withColumn("back", chunk_reuse.decode(F.col("ids"), vocabulary)).toLocalIterator():
        assert list(row.ids) == ids(row.text or "")
        assert row.back == (row.text or "")


def test_whole_tables(spark, tiny, odd, vocabulary):
    for folder in (tiny, odd):
        round_trip(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary)


def test_odd_texts(spark, vocabulary):
    texts = [None, "", " ", "a", "x" * 100_000, "ab" * 50_000, "  " * 3000 + "end", PASSAGE * 500,
             "before<|endoftext|>after" * 200, "日本語" * 4000]
    round_trip(spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id long, text string"), vocabulary)
    round_trip(spark.createDataFrame([], "doc_id long, text string"), vocabulary)


def test_decoding_replaces_broken_characters(spark, vocabulary):
    cut = ids("🙂")[:1]
    rows = spark.createDataFrame([(cut,), (None,), ([],)], "ids array<int>")
    assert [r[0] for r in rows.select(chunk_reuse.decode(F.col("ids"), vocabulary)).collect()] == [
        LIBRARY.decode(cut, skip_special_tokens=False), "", ""]
