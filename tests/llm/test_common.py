from __future__ import annotations

import operator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringworthy.llm.common import arrays, ragged, words


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé\0 \t\n\x0b\xa0", max_size=40), min_size=1, max_size=6))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    tokenised = [text.encode().lower().split() for text in texts]
    hashed = words.tokens(pa.array(texts))
    assert hashed.lengths.tolist() == [len(tokens) for tokens in tokenised]
    pairs = set(zip(sum(tokenised, []), hashed.values.tolist()))
    assert (
        len(pairs)
        == len({token for token, _ in pairs})
        == len({token_hash for _, token_hash in pairs})
    )


def test_long_token_hashes_depend_on_every_byte_and_byte_order():
    halves = ["abcdefgh", "ijklmnop"]
    texts = ["".join(halves), "".join(halves[::-1]), "x" * 100_000, "x" * 99_999 + "y"]
    assert len(set(words.tokens(pa.array(texts)).values)) == 4


def test_terms_ignore_case_and_unicode_punctuation():
    hashed = words.terms(pa.array(["«L’ÉTÉ», 2—3!夏天。", "l'été 2 3 夏 天"]))
    assert hashed.offsets.tolist() == [0, 6, 12]
    assert hashed.values[:6].tolist() == hashed.values[6:].tolist()


def test_slice_by_size_respects_limit_and_covers_all_rows():
    slices = ragged.slice_by_size(np.array([3, 0, 4, 20, 5, 5, 1]), 10)
    assert [(chunk.start, chunk.stop) for chunk in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_prefix_sums_and_split_into_runs_handle_any_array_length(spark):
    inputs = [[n * n % 7 // 3 for n in range(size)] for size in (0, 1, 2, 7, 8, 9, 70)]
    df = spark.createDataFrame([(values,) for values in inputs], "numbers array<int>")
    numbers = F.col("numbers")
    result = df.select(
        numbers,
        arrays.prefix_sums(numbers),
        arrays.split_into_runs(numbers, operator.ne),
    )
    for values, sums, runs in result.collect():
        assert sums == list(accumulate(values))
        assert runs == [list(run) for _, run in groupby(values)]
