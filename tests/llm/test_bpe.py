"""Token counts and BPE ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierflow.llm import bpe_codec, token_counts
from tierflow.llm.bpe_tables import read_vocabulary

TEXTS = st.lists(st.sampled_from(list("aaehinst  \n\t'sABz019.,!-_éß漢🎉 ") + ["<|endoftext|>", "the ", " that", "ing"]), max_size=80).map("".join)


@pytest.fixture(scope="module")
def library(vocabulary_path):
    return Tokenizer.from_file(vocabulary_path)


@pytest.fixture(scope="module")
def tools(vocabulary_path):
    text = read_vocabulary(vocabulary_path)
    return token_counts.TokenCounter(text), bpe_codec.Encoder(text), bpe_codec.Decoder(text)


@settings(max_examples=400, deadline=None)
@given(text=TEXTS, chunk=st.integers(1, 20))
def test_matches_the_library(library, tools, text, chunk):
    counter, encoder, decoder = tools
    ids = library.encode(text, add_special_tokens=False).ids
    assert counter.count(text) == counter.count(text, chunk) == len(ids)
    assert encoder.encode(text).tolist() == ids
    assert decoder.decode(encoder.encode(text)) == text


def test_columns_over_odd_rows(spark, odd_texts, library, vocabulary_path):
    vocabulary = read_vocabulary(vocabulary_path)
    ids = bpe_codec.encode(F.col("text"), vocabulary)
    rows = odd_texts.select("text", token_counts.count_tokens(F.col("text"), vocabulary).alias("n"), ids.alias("ids"))
    rows = rows.withColumn("again", bpe_codec.decode(F.col("ids"), vocabulary))
    rows = rows.withColumn("both", bpe_codec.round_trip(F.col("text"), vocabulary)).collect()
    assert len(rows) == odd_texts.count()
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.n, row.ids, row.again) == (len(expected), expected, row.text or "")
        assert (row.both.ids, row.both.text) == (row.ids, row.again)


def test_broken_bytes_decode_to_replacement_characters(tools, library):
    ids = library.encode("漢", add_special_tokens=False).ids[:1]
    assert tools[2].decode(bpe_codec.np.array(ids)) == library.decode(ids, skip_special_tokens=False)
