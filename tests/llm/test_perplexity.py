from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ringworthy.llm import queries
from ringworthy.llm.perplexity.hash_arrays import (
    HashTable,
    HashTableReader,
    shard_offsets,
)
from ringworthy.llm.perplexity.scoring import score_texts
from ringworthy.llm.perplexity.training import load_model, train_model
from tests.llm.corpus import sort_rows, generate_text, table


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKneserNey:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {}
        self.totals = Counter()
        self.freed = defaultdict(float)
        for length, counts in self.counts.items():
            n, self.discounts[length] = Counter(counts.values()), [0, 0.5, 1.0, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                scale = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3)]
                self.discounts[length] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[length]
                )
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.freed[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def grams(self, text: str | None) -> list[tuple]:
        padded = ["start"] * (self.order - 1) + tokens(text)
        return list(zip(*(padded[shift:] for shift in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        count = self.counts[len(ngram)][ngram]
        if not self.totals[ngram[:-1]]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.freed[ngram[:-1]] * lower_order_prob
        ) / self.totals[ngram[:-1]]

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))


def test_hash_table_round_trip(tmp_path):
    rng = np.random.default_rng(9)
    keys = np.sort(rng.integers(1, 2**64 - 1, 500_000, np.uint64))
    keys[0], keys[-1] = 0, 2**64 - 1
    rows = rng.zipf(1.5, (len(keys), 2))
    hash_table = HashTable(
        tmp_path.as_uri(), ".", shards=3, width=2, filled=frozenset(range(3))
    )
    offsets = shard_offsets(keys, 3)
    for shard, shard_slice in enumerate(map(slice, offsets, offsets[1:])):
        hash_table.write(
            shard, keys[shard_slice], list(rows[shard_slice].astype(np.uint64).T)
        )
    lookup_indices = rng.integers(0, len(keys), 10**6)
    reader = HashTableReader(hash_table, lambda *columns: columns)
    assert np.array_equal(reader[keys[lookup_indices]], rows[lookup_indices].T)
    assert not np.any(reader[rng.integers(1, 2**64 - 1, 10**5, np.uint64)])


@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharded_model_scores_match_reference(spark, order):
    texts = [generate_text(n % 150, n % 40) for n in range(300)]
    model = train_model(
        table(spark, enumerate(texts[:220])), order, shard_text_bytes=4000
    )
    reference_model = ReferenceKneserNey(texts[:220], order)
    actual = sorted(score_texts(table(spark, enumerate(texts)), model).collect())
    assert model.vocabulary.shards > 1
    assert [row.score for row in actual] == pytest.approx(
        list(map(reference_model.score, texts))
    )


def test_probabilities_sum_to_one_for_each_context():
    model = ReferenceKneserNey([generate_text(n, 30) for n in range(100)], 3)
    vocabulary = [word for (word,) in model.counts[1]] + ["unknown"]
    for context in (
        ("start", "start"),
        tuple(tokens(generate_text(1, 2))[:2]),
        ("unknown", b"the"),
    ):
        assert sum(
            model.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


def test_reloaded_model_scores_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (None, "A\x0bb É\xa0"),
        (3, "a b"),
        (3, "a b"),
        (4, "x " * 10**6),
    ]
    docs_df = table(spark, rows)
    path = str(tmp_path / "a model")
    train_model(docs_df, path=path)
    reference_model = ReferenceKneserNey([text for _, text in rows], 3)
    actual = sort_rows(score_texts(docs_df, load_model(spark, path)).collect())
    for (doc_id, token_count, in_vocab_count, _, score, perplexity), (
        expected_id,
        text,
    ) in zip(actual, sort_rows(rows)):
        assert (doc_id, token_count, in_vocab_count) == (
            expected_id,
            len(tokens(text)),
            len(tokens(text)),
        )
        assert score == pytest.approx(reference_model.score(text))
        assert perplexity == pytest.approx(10 ** (-score / token_count))


def test_handles_empty_input(spark):
    model = train_model(table(spark, []))
    assert score_texts(table(spark, []), model).count() == 0
    assert score_texts(table(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0, 1)
    ]


def test_perplexity_query_holds_out_one_fifth_of_documents(spark, tmp_path):
    rows = [(n, generate_text(n % 90, n % 50)) for n in range(-5, 200)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    holdout_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    train_texts = [text for doc_id, text in rows if doc_id not in holdout_ids]
    model = ReferenceKneserNey(train_texts, 3)
    counts = Counter(sum(map(tokens, train_texts), []))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row, (doc_id, text) in zip(
        sorted(queries.perplexities(spark, str(tmp_path)).collect()), rows
    ):
        token_freqs = [counts[token] for token in tokens(text)]
        assert row[:5] == (
            doc_id,
            doc_id in holdout_ids,
            len(token_freqs),
            np.count_nonzero(token_freqs),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_freqs)
        )
        assert row.score == pytest.approx(model.score(text))
