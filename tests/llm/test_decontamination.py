from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from ringworthy.llm import queries
from ringworthy.llm.decontamination.bm25 import BlockMaxIndex, postings
from ringworthy.llm.decontamination.leaks import MatchConfig, drop_leaks, find_leaks
from tests.llm.corpus import sort_rows, generate_text, table, generate_words

BENCHMARK_ITEM_SCHEMA = "item_id long, question string, answer string"


def test_posting_weights_are_bm25_normalised_per_entry(spark):
    entries = {0: [1, 1, 2], 1: [2, 3], 2: [2, 3, 4, 4, 4, 5, 6]}
    expected = {}
    for entry, terms in entries.items():
        scores = {}
        for term, tf in Counter(terms).items():
            doc_freq = sum(term in entry_terms for entry_terms in entries.values())
            idf = math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5))
            scores[term] = idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(terms) / 4))
        expected |= {
            (term, entry): score / sum(scores.values())
            for term, score in scores.items()
        }
    actual = postings(
        table(spark, entries.items(), "entry long, terms array<long>")
    ).collect()
    assert {(term, entry): weight for term, entry, weight in actual} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("threshold", [0.1, 0.4, 0.7, 1.0])
def test_wand_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(7)
    weights = np.zeros((203, 400))
    for row in weights:
        term_ids = np.unique(rng.zipf(1.3, rng.integers(1, 15)) % 400)
        row[term_ids] = rng.dirichlet(np.ones(len(term_ids)))
    entries, terms = np.nonzero(weights)
    text = rng.zipf(1.2, 6000) % 500
    starts = np.arange(0, 5900, 40)
    ends = starts + rng.integers(0, 100, len(starts))

    index = BlockMaxIndex(terms, entries, weights[entries, terms], threshold)
    hits = sorted(
        hit for batch in index.search(text, starts, ends) for hit in zip(*batch)
    )
    scores = np.array(
        [
            weights @ np.isin(range(400), text[start:end])
            for start, end in zip(starts, ends)
        ]
    )
    expected_mask = scores >= threshold - 1e-9
    assert hits and [hit[:2] for hit in hits] == list(zip(*np.nonzero(expected_mask)))
    assert [hit[2] for hit in hits] == pytest.approx(scores[expected_mask])


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(shard_words=700)])
def test_detects_injected_items_without_false_positives(spark, matching):
    items = [
        (n, generate_text(("q", n), 24), generate_text(("a", n), 6)) for n in range(30)
    ]
    items += [
        (30, generate_text("essay", 700), generate_text("verdict", 40)),
        (31, "why", generate_text("because", 20)),
    ]

    def make_doc(doc_id: int, passage: str, prefix_words: int = 150) -> tuple:
        return (
            doc_id,
            f"{generate_text(doc_id, prefix_words)} {passage} {generate_text(-doc_id, 150)}",
        )

    def get_item_text(item_id: int) -> str:
        return " ".join(items[item_id][1:])

    edited = get_item_text(2).split()
    edited[5] = edited[15] = "changed"
    docs = [
        make_doc(1, get_item_text(1).upper().replace(" ", ",\n")),
        make_doc(2, " ".join(edited)),
        make_doc(3, items[3][1]),
        make_doc(4, " ".join(reversed(get_item_text(4).split()))),
        make_doc(5, get_item_text(30)),
        make_doc(6, items[31][2]),
        make_doc(7, " ".join(get_item_text(7).split()[:6])),
        *(
            make_doc(100 + offset, get_item_text(8), prefix_words=offset)
            for offset in range(130)
        ),
        *((1000 + n, generate_text(("clean", n), 400)) for n in range(100)),
    ]
    actual = find_leaks(
        table(spark, docs), table(spark, items, BENCHMARK_ITEM_SCHEMA), matching
    ).collect()
    full_leak = "question_and_answer"
    expected = [
        (1, 1, full_leak),
        (2, 2, full_leak),
        (3, 3, "question"),
        (5, 30, full_leak),
        (6, 31, "answer"),
    ]
    assert sorted(row[:3] for row in actual) == expected + [
        (100 + n, 8, full_leak) for n in range(130)
    ]
    assert [row[4:] for row in sorted(actual)[:3]] == [(1, 1), (22 / 24, 1), (1, 0)]


def detect_contamination_brute_force(
    text: str, question: list, answer: list, config: MatchConfig
) -> str:
    match_counts = {}
    for name, part in (("question", question), ("answer", answer)):
        ngram_size = min(config.gram_words, len(part))
        covered = set()
        for start in range(len(part) - ngram_size + 1):
            if f" {' '.join(part[start : start + ngram_size])} " in f" {text} ":
                covered.update(range(start, start + ngram_size))
        if part and len(covered) / len(part) >= config.min_overlap:
            match_counts[name] = len(covered)
    meets_min_words = sum(match_counts.values()) >= min(
        config.min_words, len(question + answer)
    )
    return "_and_".join(match_counts) if meets_min_words else ""


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(min_overlap=0.3, min_words=2)]
)
def test_find_leaks_matches_brute_force(spark, matching):
    sizes = [
        (20, 10),
        (16, 8),
        (21, 11),
        (30, 15),
        (9, 1),
        (5, 4),
        (2, 2),
        (1, 0),
        (2, 12),
    ]
    items = [
        (generate_words(("q", q, a), q), generate_words(("a", q, a), a))
        for q, a in sizes
    ]
    items += [(["la"] * 12 + generate_words("rare", 8), generate_words("rarer", 9))]
    items += [
        (
            generate_words("stem", 12) + generate_words(("end", n), 8),
            generate_words(("why", n), 9),
        )
        for n in range(9)
    ]
    passages = []
    for question, answer in items:
        overlap_words = math.ceil(0.6 * len(question))
        scattered = [
            word
            for start in range(0, overlap_words, 3)
            for word in question[start : start + 3] + generate_words(start, 40, "fr")
        ]
        passages += [question + answer, answer, answer[1:], scattered]
        passages += [
            question[:overlap_words],
            question[-overlap_words:],
            question[: overlap_words - 1],
        ]
    docs = [
        (
            n,
            " ".join(
                [*generate_words(n, n, "de"), *passage, *generate_words(-n, 150, "de")]
            ),
        )
        for n, passage in enumerate(passages)
    ]
    expected = [
        (doc_id, item_id, leak_type)
        for doc_id, text in docs
        for item_id, item in enumerate(items)
        if (leak_type := detect_contamination_brute_force(text, *item, matching))
    ]
    item_rows = [
        (n, " ".join(question), " ".join(answer))
        for n, (question, answer) in enumerate(items)
    ]
    actual = find_leaks(
        table(spark, docs), table(spark, item_rows, BENCHMARK_ITEM_SCHEMA), matching
    ).collect()
    assert len(actual) == len(expected) > len(items)
    assert sorted(row[:3] for row in actual) == expected


def test_larger_below_threshold_match_does_not_mask_leak(spark):
    question = generate_words("question", 50)
    answer = generate_text("answer", 10)
    docs = table(
        spark,
        [(1, " ".join([*question[:25], generate_text("between", 2000, "de"), answer]))],
    )
    actual = find_leaks(
        docs, table(spark, [(1, " ".join(question), answer)], BENCHMARK_ITEM_SCHEMA)
    ).collect()
    assert sort_rows(actual) == [(1, 1, "answer", 1, 0, 1)]


def test_detects_verbatim_span_regardless_of_item_length(spark):
    question = generate_words("essay", 700)
    answer = generate_words("verdict", 100)
    short_item = generate_words("short", 59)
    long_item = question + answer
    items = [(1, question, answer), (2, short_item[:40], short_item[40:])]
    passages = {-1: question[100:500], -2: short_item[17:51]}
    expected = [(-2, 2, "question_and_answer"), (-1, 1, "question")]
    for start in range(len(long_item) - 31):
        passages |= {
            start: long_item[start : start + 32],
            1000 + start: long_item[start : start + 31],
        }
        leak_type = (
            "question"
            if start + 32 <= 700
            else "answer" if start >= 700 else "question_and_answer"
        )
        expected.append((start, 1, leak_type))
    docs = [
        (n, " ".join(["before", *passage, "after"])) for n, passage in passages.items()
    ]
    item_rows = [(n, *map(" ".join, parts)) for n, *parts in items]
    actual = find_leaks(
        table(spark, docs), table(spark, item_rows, BENCHMARK_ITEM_SCHEMA)
    ).collect()
    assert len(actual) == len(expected)
    assert sorted(row[:3] for row in actual) == expected


def test_handles_null_duplicate_long_and_empty_inputs(spark):
    question = generate_text("question", 20)
    items = [
        (1, question, None),
        (1, question, None),
        (None, question, ""),
        (2, None, None),
    ]
    long_text = " ".join([*generate_words("long", 100_000), question])
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "no id"),
        (4, "another text under this id"),
    ]
    docs = table(
        spark, [*clean_rows, (4, long_text), (None, question), (None, question)]
    )
    items = table(spark, items, BENCHMARK_ITEM_SCHEMA)
    actual = (
        find_leaks(docs, items).select("doc_id", "item_id", "answer_overlap").collect()
    )
    expected = [
        (doc_id, item_id, None) for doc_id in (4, None, None) for item_id in (1, None)
    ]
    assert sort_rows(actual) == sort_rows(expected)

    decontaminated = drop_leaks(docs, items)
    assert decontaminated.columns == docs.columns
    assert sort_rows(decontaminated.select("doc_id", "text").collect()) == sort_rows(
        clean_rows
    )
    assert find_leaks(table(spark, []), items).count() == 0
    assert find_leaks(docs, table(spark, [], BENCHMARK_ITEM_SCHEMA)).count() == 0


def test_benchmark_leaks_finds_all_verbatim_items_and_only_high_overlap_matches(
    spark, sample_dir
):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    items = queries.read_table(spark, sample_dir, "benchmark").collect()
    verbatim_pairs = {
        (d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text
    }
    leaks_by_pair = {
        row[:2]: row for row in queries.benchmark_leaks(spark, sample_dir).collect()
    }
    assert verbatim_pairs and verbatim_pairs <= leaks_by_pair.keys()
    assert all(row.question_overlap > 0.8 for row in leaks_by_pair.values())
