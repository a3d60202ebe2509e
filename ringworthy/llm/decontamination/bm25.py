"""BM25 inverted index that retrieves all entries scoring at or above a threshold.

Weights are normalized by each entry's self-score, so a score is the weighted fraction of the entry
found in a passage, and a single threshold works for entries of any length.

Retrieval uses block-max WAND (Ding and Suel, 2011) with blocks defined as entry ID ranges
(Dimopoulos, Nepomnyachiy and Suel, 2013). Block maxima prune nearly all blocks without reading
their postings. In the remaining blocks, cursors skip from pivot to pivot. The search is vectorized
over all passages in a batch, and the result is identical to exhaustive scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringworthy.llm.common import ragged
from ringworthy.runtime.scratch import materialize

K1 = 1.2
B = 0.75
BLOCK_ENTRIES = 8

_ROUNDING_TOLERANCE = 1e-9
_MAX_WORK_PER_BATCH = 1 << 20

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def postings(entries_df: DataFrame) -> DataFrame:
    """Build postings (``term``, ``entry``, ``weight``) from materialized ``entry``, ``terms`` rows."""
    num_entries, avg_length = entries_df.agg(
        F.count("*"), F.avg(F.size("terms"))
    ).first()
    term_freqs_df = materialize(
        entries_df.select(
            "entry", F.size("terms").alias("length"), F.explode("terms").alias("term")
        )
        .groupBy("entry", "length", "term")
        .agg(F.count("*").alias("tf"))
    )
    doc_freqs_df = materialize(
        term_freqs_df.groupBy("term").agg(F.count("*").alias("df"))
    )
    idf = F.log1p((num_entries - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") / F.lit(avg_length))
    score = idf * F.col("tf") * (K1 + 1) / (F.col("tf") + length_norm)
    self_score = F.sum(score).over(Window.partitionBy("entry"))
    return term_freqs_df.join(doc_freqs_df, "term").select(
        "term", "entry", (score / self_score).alias("weight")
    )


class BlockMaxIndex:
    """In-memory inverted index for queries at a fixed ``threshold``. Entry IDs start at 0."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        threshold: float,
    ) -> None:
        vocabulary, term_ids, doc_freqs = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        self._vocabulary = pd.Index(vocabulary)
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._blocks = int(entries.max()) // BLOCK_ENTRIES + 1
        self._entries = self._blocks * BLOCK_ENTRIES

        keys = term_ids * self._entries + entries
        order = np.argsort(keys)
        self._postings = keys[order]
        self._weights = weights[order]
        self._runs, self._run_offsets, self._run_maxima = _runs(
            self._postings, self._weights
        )

        # Block pruning assumes that an entry's most frequent terms match, up to half the threshold.
        # This avoids scanning the long posting lists of stop words like "the".
        is_frequent = _mark_frequent_terms(
            entries, doc_freqs[term_ids], weights, threshold / 2
        )
        entry_allowances = np.bincount(entries, weights * is_frequent, self._entries)
        self._allowances = entry_allowances.reshape(-1, BLOCK_ENTRIES).max(axis=1)
        is_selective = ~is_frequent[order]
        run_keys, _, self._screen_maxima = _runs(
            self._postings[is_selective], self._weights[is_selective]
        )
        self._screen_blocks = run_keys % self._blocks
        self._screen_offsets = np.searchsorted(
            run_keys // self._blocks, np.arange(len(vocabulary) + 1)
        )

    def search(
        self, word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[Hits]:
        """Yield (passage, entry, score) arrays for passages given as ranges of ``word_hashes``."""
        terms = self._vocabulary.get_indexer(word_hashes)[
            ragged.concat_ranges(starts, ends - starts)
        ]
        pair_keys = ragged.segment_ids(ends - starts) * len(self._vocabulary) + terms
        passages, terms = np.divmod(
            ragged.distinct(pair_keys[terms >= 0])[0], len(self._vocabulary)
        )
        offsets = np.searchsorted(passages, np.arange(len(starts) + 1))
        lengths = np.diff(offsets)
        block_counts = self._screen_offsets[terms + 1] - self._screen_offsets[terms]
        for batch in ragged.slice_by_size(
            ragged.segment_sums(block_counts, offsets, np.int64), _MAX_WORK_PER_BATCH
        ):
            rows = slice(offsets[batch.start], offsets[batch.stop])
            candidates, blocks = self._live_blocks(
                passages[rows], terms[rows], block_counts[rows]
            )
            for chunk in ragged.slice_by_size(lengths[candidates], _MAX_WORK_PER_BATCH):
                query_passages = candidates[chunk]
                query_ids = ragged.segment_ids(lengths[query_passages])
                query_terms = terms[
                    ragged.concat_ranges(
                        offsets[query_passages], lengths[query_passages]
                    )
                ]
                for matched, entries, scores in self._wand(
                    query_ids, query_terms, blocks[chunk][query_ids]
                ):
                    yield query_passages[matched], entries, scores

    def _live_blocks(
        self, passages: np.ndarray, terms: np.ndarray, block_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (passage, block) pairs whose score upper bound reaches the threshold."""
        runs = ragged.concat_ranges(self._screen_offsets[terms], block_counts)
        pair_keys = (
            np.repeat(passages, block_counts) * self._blocks + self._screen_blocks[runs]
        )
        pair_ids, pairs = pd.factorize(pair_keys)
        upper_bounds = np.bincount(pair_ids, self._screen_maxima[runs], len(pairs))
        is_live = (
            upper_bounds + self._allowances[pairs % self._blocks] >= self._threshold
        )
        return np.divmod(pairs[is_live], self._blocks)

    def _wand(
        self, query_ids: np.ndarray, terms: np.ndarray, blocks: np.ndarray
    ) -> Iterator[Hits]:
        """Run WAND on a batch of single-block queries, with one cursor per query term in the block."""
        run_keys = terms * self._blocks + blocks
        runs = np.minimum(np.searchsorted(self._runs, run_keys), len(self._runs) - 1)
        cursors = self._run_offsets[runs]
        is_active = self._runs[runs] == run_keys
        num_queries = query_ids[-1] + 1
        while is_active.any():
            query_ids = query_ids[is_active]
            runs = runs[is_active]
            cursors = cursors[is_active]
            order = np.argsort(
                query_ids * self._entries + self._postings[cursors] % self._entries
            )
            query_ids = query_ids[order]
            runs = runs[order]
            cursors = cursors[order]
            entries = self._postings[cursors] % self._entries

            # The pivot is the first entry where the cumulative upper bound reaches the threshold.
            can_reach = (
                _grouped_cumsum(self._run_maxima[runs], query_ids) >= self._threshold
            )
            pivots = np.full(num_queries, self._entries)
            np.minimum.at(pivots, query_ids[can_reach], entries[can_reach])

            pivot_keys = self._postings[cursors] - entries + pivots[query_ids]
            cursors = np.maximum(cursors, np.searchsorted(self._postings, pivot_keys))
            run_ends = self._run_offsets[runs + 1]
            on_pivot = (cursors < run_ends) & (
                self._postings.take(cursors, mode="clip") == pivot_keys
            )
            scores = np.bincount(
                query_ids[on_pivot], self._weights[cursors[on_pivot]], num_queries
            )
            matched = np.flatnonzero(scores >= self._threshold)
            yield matched, pivots[matched], scores[matched]
            cursors += on_pivot
            is_active = cursors < run_ends


def _runs(
    keys: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key, posting offsets and maximum weight of each (term, block) pair."""
    offsets = ragged.run_offsets(keys // BLOCK_ENTRIES)
    starts = offsets[:-1]
    return keys[starts] // BLOCK_ENTRIES, offsets, np.maximum.reduceat(weights, starts)


def _grouped_cumsum(values: np.ndarray, sorted_groups: np.ndarray) -> np.ndarray:
    offsets = ragged.run_offsets(sorted_groups)
    cumulative = np.cumsum(values)
    return cumulative - np.repeat((cumulative - values)[offsets[:-1]], np.diff(offsets))


def _mark_frequent_terms(
    entries: np.ndarray, doc_freqs: np.ndarray, weights: np.ndarray, limit: float
) -> np.ndarray:
    """Flag each entry's most frequent terms while their cumulative weight is below ``limit``."""
    order = np.lexsort((-doc_freqs, entries))
    is_frequent = np.empty(len(order), bool)
    is_frequent[order] = _grouped_cumsum(weights[order], entries[order]) < limit
    return is_frequent
