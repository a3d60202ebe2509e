"""Find and remove documents that contain the question or answer of a benchmark item.

Questions and answers are split into short entries and indexed by the same word n-grams used for
verification. Every document is a query, and an entry's threshold never exceeds the minimum score
a leak can produce, so the result is equivalent to verifying every (document, item) pair. Each
candidate item is verified against the text around the n-grams it shares with the document.

The corpus is never shuffled. The index is built in Spark and broadcast in shards of bounded size,
with one corpus scan per shard. A typical benchmark suite fits in a single shard.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringworthy.llm.common import ragged, words
from ringworthy.llm.common.batches import (
    Batches,
    to_list_array,
    map_batches,
    map_text_batches,
    chunk_batches,
    sanitize_text,
)
from ringworthy.llm.common.documents import (
    WORD_PATTERN,
    to_keyed_texts,
    text_or_empty,
    exclude_keys,
)
from ringworthy.llm.decontamination.bm25 import BlockMaxIndex, postings
from ringworthy.runtime.scratch import materialize

_FINDINGS_SCHEMA = (
    "leak string, score double, question_overlap double, answer_overlap double"
)
_FINDING_TYPES = (pa.string(), pa.float64(), pa.float64(), pa.float64())
_ITEM_PARTS = ("question", "answer")
# Prevents floating-point rounding from rejecting a score equal to its threshold.
_TOLERANCE_FACTOR = 1 - 1e-6


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection settings. Words are case-insensitive sequences of letters and digits.

    The overlap of a question or answer is the fraction of its words covered by n-grams of length
    ``gram_words`` that also occur in a single region of the text. A region extends past matching
    n-grams by ``passage_words`` plus the item's length. A part is leaked if its overlap reaches
    ``min_overlap`` and the leaked parts together match ``min_words`` words, or every word of a
    shorter item. An exact match of ``run_words`` consecutive words is a leak regardless of overlap,
    even if it spans the question and the answer.

    An item is verified if a text reaches ``min_score`` times the self-score of one of its entries,
    or the minimum score a leak can produce, whichever is lower.
    ``shard_words`` limits index memory and does not affect the result.
    """

    min_score: float = 0.5
    min_overlap: float = 0.6
    min_words: int = 8
    gram_words: int = 3
    entry_words: int = 32
    passage_words: int = 128
    shard_words: int = 2_000_000
    run_words: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.min_score <= 1 and 0 < self.min_overlap <= 1):
            raise ValueError("min_score and min_overlap are shares above 0")
        if not 0 < self.entry_words < self.passage_words:
            raise ValueError("a passage must be longer than an entry")
        if self.run_words < 2 * self.gram_words:
            raise ValueError("run_words must be at least twice gram_words")


def split_into_continuations(
    items_df: DataFrame, answer_fraction: float = 1 / 3
) -> DataFrame:
    """Split each item's ``text`` into a ``question`` prefix and an ``answer`` continuation."""
    tokens = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    answer_length = F.floor(F.size(tokens) * answer_fraction).cast("int")
    question_length = F.size(tokens) - answer_length
    return items_df.select(
        "item_id",
        F.array_join(F.slice(tokens, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(tokens, question_length + 1, answer_length), " ").alias(
            "answer"
        ),
    )


def _grams(terms: words.RaggedArray, width: int) -> words.RaggedArray:
    """Hash each n-gram of ``width`` words. A shorter, non-empty text produces a single n-gram."""
    counts = np.maximum(terms.lengths - width + 1, terms.lengths > 0)
    starts = ragged.concat_ranges(terms.offsets[:-1], counts)
    lengths = np.repeat(terms.lengths, counts)
    hashes = terms.values[starts]
    for step in range(1, width):
        extended_hashes = words.mix64(hashes) + terms.values.take(
            starts + step, mode="clip"
        )
        hashes = np.where(step < lengths, extended_hashes, hashes)
    return words.RaggedArray(hashes.view(np.int64), ragged.lengths_to_offsets(counts))


def _get_sequence(sequences: words.RaggedArray, index: int) -> np.ndarray:
    return sequences.values[sequences.offsets[index] : sequences.offsets[index + 1]]


def _build_term_lists(texts: pa.Array, gram_words: int) -> list[pa.Array]:
    terms = words.terms(texts)
    ngrams = _grams(terms, gram_words)
    return [
        to_list_array(terms.values.view(np.int64), terms.offsets),
        to_list_array(*ngrams),
    ]


def _hash_items(items_df: DataFrame, gram_words: int) -> DataFrame:
    """Hash each item's words and n-grams, deduplicate items and assign a unique ``item`` ID."""
    hashed_df = items_df.select("item_id", *_ITEM_PARTS)
    hash_texts = partial(_build_term_lists, gram_words=gram_words)
    for part in _ITEM_PARTS:
        texts = hashed_df.withColumnRenamed(part, "text")
        hashed_df = map_text_batches(
            texts, hash_texts, f"{part} array<long>, {part}_grams array<long>"
        )
    return materialize(
        hashed_df.distinct().withColumn("item", F.monotonically_increasing_id())
    )


def _entries(items_df: DataFrame, part_index: int, config: MatchConfig) -> DataFrame:
    """Split the n-grams of each question (``part_index`` 0) or answer (1) evenly into entries.

    A text that leaks an item contains at least ``needed`` distinct n-grams of one of its entries.
    """
    part_length = F.size(_ITEM_PARTS[part_index])
    other_length = F.size(_ITEM_PARTS[1 - part_index])
    ngrams = F.col(f"{_ITEM_PARTS[part_index]}_grams")
    width = F.least(part_length, F.lit(config.gram_words))
    # The longer part detects leaks of both parts, so the shorter only needs to detect its own.
    min_part_words = F.least(part_length + other_length, F.lit(config.min_words))
    min_part_words -= F.when(part_length >= other_length, other_length).otherwise(0)
    required_words = F.greatest(
        min_part_words, F.ceil(part_length * config.min_overlap * _TOLERANCE_FACTOR)
    )

    num_ngrams = F.size(ngrams).cast("long")
    num_entries = F.ceil(num_ngrams / config.entry_words)
    start, end = (
        F.floor((F.col("part") + step) * num_ngrams / num_entries).cast("int")
        for step in (0, 1)
    )
    terms = F.slice(ngrams, start + 1, end - start)
    # An n-gram covers at most `width` words, and some entry has at least its share of the matches.
    overlap_ngrams = F.ceil(F.ceil(required_words / width) * (end - start) / num_ngrams)
    # At least half of an exact match lies in one part, where it fills an entry or spans at most two.
    half_run = math.ceil(config.run_words / 2)
    run_ngrams = F.least(F.ceil((half_run - width + 1) / 2), end - start)
    can_match_overlap = required_words <= part_length
    can_match_run = part_length >= half_run
    required_ngrams = F.least(
        F.when(can_match_overlap, overlap_ngrams), F.when(can_match_run, run_ngrams)
    )
    num_duplicates = F.size(terms) - F.size(F.array_distinct(terms))
    entry = F.struct(
        "item",
        (F.col("part") * 2 + part_index).alias("part"),
        width.alias("width"),
        F.greatest(required_ngrams - num_duplicates, F.lit(1)).alias("needed"),
    )
    return (
        items_df.filter((part_length > 0) & (can_match_overlap | can_match_run))
        .withColumn("part", F.explode(F.sequence(F.lit(0), num_entries - 1)))
        .select(entry.alias("entry"), terms.alias("terms"))
    )


def _min_match_scores(
    entries: np.ndarray, weights: np.ndarray, min_matches: np.ndarray
) -> np.ndarray:
    """Sum the ``min_matches`` smallest posting weights of each entry."""
    order = np.lexsort((weights, entries))
    sizes = np.bincount(entries)
    smallest = order[ragged.concat_ranges(0 * sizes, sizes) < min_matches[order]]
    return np.bincount(entries[smallest], weights[smallest])


def _count_covered_words(part: list[int], text: list[int], gram_words: int) -> int:
    """Count the words of ``part`` covered by an n-gram that also occurs in ``text``."""
    width = min(gram_words, len(part))
    text_ngrams = set(zip(*(text[start:] for start in range(width))))
    part_ngrams = enumerate(zip(*(part[start:] for start in range(width))))
    return len(
        {
            pos + step
            for pos, ngram in part_ngrams
            if ngram in text_ngrams
            for step in range(width)
        }
    )


def _has_common_ngram(part: list[int], text: list[int], run_words: int) -> bool:
    return len(part) >= run_words and _count_covered_words(part, text, run_words) > 0


def _classify_leak(
    parts: dict[str, list[int]], region: list[int], config: MatchConfig
) -> tuple | None:
    """Return the matched word count, leak type and both overlaps, or None if there is no leak."""
    covered = {
        name: _count_covered_words(part, region, config.gram_words)
        for name, part in parts.items()
    }
    overlaps = {name: covered[name] / len(part) for name, part in parts.items() if part}
    leaked_parts = [
        name for name, overlap in overlaps.items() if overlap >= config.min_overlap
    ]
    item_words = parts["question"] + parts["answer"]
    if sum(map(covered.get, leaked_parts)) < min(config.min_words, len(item_words)):
        leaked_parts = []
    num_matched = sum(covered.values())
    run_words = config.run_words
    if num_matched >= run_words - config.gram_words:
        leaked_parts = [
            name
            for name in parts
            if name in leaked_parts or _has_common_ngram(parts[name], region, run_words)
        ]
        if not leaked_parts and _has_common_ngram(item_words, region, run_words):
            leaked_parts = list(parts)
    return (
        (num_matched, "_and_".join(leaked_parts), *map(overlaps.get, _ITEM_PARTS))
        if leaked_parts
        else None
    )


class _IndexShard:
    """A subset of the benchmark items and their index, broadcast to executors."""

    def __init__(
        self, items: pa.Table, postings_table: pa.Table, config: MatchConfig
    ) -> None:
        self._items = items.sort_by("item").combine_chunks()
        self._matching = config
        item_rows = np.searchsorted(
            self._items["item"].to_numpy(), postings_table["item"].to_numpy()
        )
        entry_keys, entries = np.unique(
            item_rows << 32 | postings_table["part"].to_numpy(), return_inverse=True
        )
        self._item_of_entry = entry_keys >> 32
        terms = postings_table["term"].to_numpy()
        weights = postings_table["weight"].to_numpy()
        self._widths = np.unique(postings_table["width"].to_numpy()).tolist()
        self._sought = words.RaggedArray(
            terms[np.argsort(item_rows)],
            ragged.lengths_to_offsets(np.bincount(item_rows)),
        )
        min_scores = _min_match_scores(
            entries, weights, postings_table["needed"].to_numpy()
        )
        self._thresholds = np.minimum(min_scores, config.min_score)
        # Normalize weights by their entry's threshold so the whole index can use one threshold.
        self._index = BlockMaxIndex(
            terms, entries, weights / self._thresholds[entries], _TOLERANCE_FACTOR
        )

    def _retrieve(self, ngrams: list[words.RaggedArray]) -> dict[int, dict[int, float]]:
        """Return each document's candidate items, with the best entry score for each item."""
        hits = defaultdict(lambda: defaultdict(float))
        for hashes, offsets in ngrams:
            for docs, entries, scaled_scores in self._index.search(
                hashes, offsets[:-1], offsets[1:]
            ):
                scores = scaled_scores * self._thresholds[entries]
                for doc, item, score in zip(docs, self._item_of_entry[entries], scores):
                    hits[doc][item] = max(hits[doc][item], score)
        return hits

    def _verify(
        self, text: np.ndarray, item: int, positions: np.ndarray
    ) -> tuple | None:
        """Return the type and overlaps of the leak near ``positions`` matching most words, if any."""
        config = self._matching
        parts = {name: self._items[name][item].as_py() for name in _ITEM_PARTS}
        margin = sum(map(len, parts.values())) + config.passage_words
        regions = _pad_and_merge_spans(
            [(pos, pos + config.gram_words) for pos in positions.tolist()], margin
        )
        results = (
            _classify_leak(parts, text[start:end].tolist(), config)
            for start, end in regions
        )
        best = max(filter(None, results), key=lambda result: result[0], default=None)
        return best and best[1:]

    def leaks(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        terms = words.terms(docs["text"])
        ngrams_by_width = [_grams(terms, width) for width in self._widths]
        matches = []
        for doc, scores in self._retrieve(ngrams_by_width).items():
            text = _get_sequence(terms, doc).view(np.int64)
            find_positions = _build_ngram_locator(
                [_get_sequence(ngrams, doc) for ngrams in ngrams_by_width]
            )
            for item, score in scores.items():
                if result := self._verify(
                    text, item, find_positions(_get_sequence(self._sought, item))
                ):
                    leak_type, *overlaps = result
                    matches.append((doc, item, leak_type, round(score, 6), *overlaps))
        if matches:
            doc_rows, item_rows, *findings = map(list, zip(*matches))
            ids = (
                docs["doc_id"].take(doc_rows),
                self._items["item_id"].take(item_rows).combine_chunks(),
            )
            names = [
                "doc_id",
                "item_id",
                "leak",
                "score",
                "question_overlap",
                "answer_overlap",
            ]
            yield pa.record_batch(
                [*ids, *map(pa.array, findings, _FINDING_TYPES)], names
            )


def _build_ngram_locator(
    ngrams_by_width: list[np.ndarray],
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that looks up the word positions where given n-grams start in a text."""
    hashes = np.concatenate(ngrams_by_width)
    order = np.argsort(hashes)
    hashes, positions = (
        hashes[order],
        np.concatenate([np.arange(len(ngrams)) for ngrams in ngrams_by_width])[order],
    )

    def find_positions(query_hashes: np.ndarray) -> np.ndarray:
        starts, ends = (
            hashes.searchsorted(np.unique(query_hashes), side)
            for side in ("left", "right")
        )
        return positions[ragged.concat_ranges(starts, ends - starts)]

    return find_positions


def _pad_and_merge_spans(spans: list[tuple], margin: int) -> list[list[int]]:
    """Pad each span by ``margin`` on both sides and merge overlapping or adjacent spans."""
    merged = []
    for start, end in sorted(spans):
        if merged and start - margin <= merged[-1][1]:
            merged[-1][1] = end + margin
        else:
            merged.append([max(0, start - margin), end + margin])
    return merged


def _search_shard(
    texts: DataFrame, shard: _IndexShard, schema: StructType
) -> DataFrame:
    broadcast_shard = texts.sparkSession.sparkContext.broadcast(shard)

    def search_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches):
            yield from broadcast_shard.value.leaks(chunk)

    try:
        return materialize(map_batches(texts, search_batches, schema))
    finally:
        broadcast_shard.destroy()


def find_leaks(
    docs_df: DataFrame, items_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document and leaked item (``item_id``, ``question``, ``answer``).

    Output columns are ``doc_id``, ``item_id``, ``leak`` (question, answer or question_and_answer),
    the best entry's ``score``, ``question_overlap`` and ``answer_overlap``. Clean documents are
    omitted.

    Null and empty texts never match, and long texts are not truncated. A null or empty part has a
    null overlap, and its item is evaluated on the other part. IDs, including nulls, are passed
    through. Duplicate documents are each reported, duplicate items are reported once, and tied
    items are all reported. The result is empty if either input is empty.
    """
    texts = docs_df.select("doc_id", sanitize_text())
    items_df = _hash_items(items_df, config.gram_words)
    id_fields = texts.schema["doc_id"], items_df.schema["item_id"]
    schema = StructType([*id_fields, *StructType.fromDDL(_FINDINGS_SCHEMA)])
    total_words = items_df.agg(F.sum(F.size("question") + F.size("answer"))).first()[0]
    if not total_words:
        return docs_df.sparkSession.createDataFrame([], schema)

    num_shards = math.ceil(total_words / config.shard_words)
    entries_df = _entries(items_df, 0, config).union(_entries(items_df, 1, config))
    postings_df = postings(entries_df).select("entry.*", "term", "weight")
    shard_results = []
    for shard_id in range(num_shards):
        in_shard = F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard_id
        if len(shard_postings := postings_df.filter(in_shard).toArrow()):
            shard = _IndexShard(
                items_df.filter(in_shard).toArrow(), shard_postings, config
            )
            shard_results.append(_search_shard(texts, shard, schema))
    return reduce(DataFrame.union, shard_results)


def drop_leaks(
    docs_df: DataFrame, items_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    return exclude_keys(
        docs_df, find_leaks(to_keyed_texts(docs_df), items_df, config).select("doc_id")
    )
