from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from ringworthy.llm import queries
from ringworthy.llm.mixing.copies import Stratum, allocate_copies
from ringworthy.llm.mixing.flow import allocate_capped_shares, min_cost_flow
from ringworthy.llm.mixing.selection import apply_mix, plan_mix
from tests.llm.corpus import sort_rows, table


def test_redistributes_excess_until_no_cap_is_exceeded():
    assert allocate_capped_shares(120, [3, 1, 2, 0], [30, 100, 50, 9]) == [
        30,
        40,
        50,
        0,
    ]
    assert allocate_capped_shares(120, [1, 1], [10, 0]) == [10, 0]


def test_allocates_shared_words_to_minimize_repetition():
    flows = min_cost_flow({(0,): 320, (0, 1): 320, (1,): 320}, [320, 640], max_epochs=2)
    assert flows == {(0,): {0: 320}, (0, 1): {0: 0, 1: 320}, (1,): {1: 320}}


def test_splits_shortfall_proportionally_across_competing_sources():
    assert min_cost_flow({(0, 1): 1000}, [3000, 1000], max_epochs=2) == {
        (0, 1): {0: 1500, 1: 500}
    }


@pytest.mark.parametrize("seed", range(20))
def test_flow_is_maximum_and_has_min_cost_for_its_source_totals(seed):
    rng = random.Random(seed)
    patterns = rng.sample([(0,), (1,), (2,), (0, 1), (1, 2), (0, 2)], 3)
    sizes = {pattern: rng.choice([1, 2, 4]) for pattern in patterns}
    quotas = [rng.randint(0, 4) for _ in range(3)]
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def evaluate_flow(amounts: list[int]) -> tuple | None:
        pattern_totals = Counter()
        source_totals = [0, 0, 0]
        for (pattern, source), amount in zip(arcs, amounts):
            pattern_totals[pattern] += amount
            source_totals[source] += amount
        is_feasible = all(pattern_totals[p] <= 2 * sizes[p] for p in sizes) and all(
            map(int.__le__, source_totals, quotas)
        )
        return (
            (
                source_totals,
                sum(n * (n + 1) / sizes[p] for p, n in pattern_totals.items()),
            )
            if is_feasible
            else None
        )

    flows = min_cost_flow(sizes, quotas, max_epochs=2)
    source_totals, cost = evaluate_flow(
        [flows[pattern][source] for pattern, source in arcs]
    )
    feasible_flows = list(
        filter(
            None, map(evaluate_flow, product(*(range(quotas[s] + 1) for _, s in arcs)))
        )
    )
    assert sum(source_totals) == max(
        sum(candidate_totals) for candidate_totals, _ in feasible_flows
    )
    assert cost == min(
        candidate_cost
        for candidate_totals, candidate_cost in feasible_flows
        if candidate_totals == source_totals
    )


@pytest.mark.parametrize("seed", range(30))
def test_allocated_copies_meet_word_targets_with_even_repetition(seed):
    rng = random.Random(seed)
    sizes = sorted({0, *range(1, 30), *rng.sample(range(30, 900), 200)}, reverse=True)
    strata = [Stratum(size, rng.randint(1, 4), rng.random()) for size in sizes]
    total_words = sum(size * count for size, count, _ in strata)
    target_words = [rng.randint(0, total_words) for _ in range(3)]
    allocations = list(allocate_copies(strata, target_words, max_epochs=3))

    allocated_words = [
        sum(map(int.__mul__, sizes, copies)) for copies in zip(*allocations)
    ]
    assert allocated_words == pytest.approx(target_words, abs=30)
    epochs = sum(target_words) // total_words
    for (size, count, _), copies in zip(strata, allocations):
        assert min(copies) >= 0
        assert (
            epochs * count <= sum(copies) <= (epochs + 1) * count
            if size
            else not any(copies)
        )


def test_source_meets_target_despite_very_long_document(spark):
    sizes = [20_000, *range(1, 141)]
    rows = [(n, "w " * size, "books") for n, size in enumerate(sizes)]
    docs_df = table(spark, rows, "doc_id long, text string, source string")
    draws = plan_mix(docs_df, {"books": 1}, budget=1.5).draws.collect()
    assert sum(row.taken for row in draws) == pytest.approx(1.5 * sum(sizes), rel=0.01)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in draws)


def test_overlapping_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(6)
    patterns = [["web"]] * 4 + [["web", "news"], ["news"], ["books", "news"], ["books"]]
    rows = [(n, "w " * rng.randint(1, 20), rng.choice(patterns)) for n in range(1500)]
    docs_df = table(spark, rows, "doc_id long, text string, source array<string>")
    weights = {"web": 2, "news": 2, "books": 1}
    mix = plan_mix(docs_df, weights, budget=1.2)

    words_by_source = Counter()
    copies_by_doc = Counter()
    for row in apply_mix(docs_df, mix).collect():
        assert row.taken_for in row.source and row.epoch in (1, 2)
        words_by_source[row.taken_for] += len(row.text.split())
        copies_by_doc[row.doc_id] += 1
    word_budget = 1.2 * sum(len(text.split()) for _, text, _ in rows)
    for name, weight in weights.items():
        assert words_by_source[name] == pytest.approx(word_budget * weight / 5, abs=60)
    assert all(copies_by_doc[n] <= 1 for n, _, sources in rows if sources == ["web"])

    def count_copies(mix_plan) -> Counter:
        return +Counter(
            {row.doc_id: len(row.taken_for) for row in mix_plan.draws.collect()}
        )

    assert (
        count_copies(plan_mix(docs_df.repartition(7), weights, budget=1.2))
        == +copies_by_doc
    )
    assert (
        count_copies(plan_mix(docs_df, weights, budget=1.2, seed=1)) != +copies_by_doc
    )


def test_handles_edge_case_rows(spark):
    schema = "doc_id long, text string, source string"
    long_text = "w " * 200_000
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, long_text, "a"),
        (3, long_text, "a"),
        (4, "x y", "other"),
    ]
    docs_df = table(spark, [*rows, (None, "x\ty z", None)], schema)
    draws_df = plan_mix(docs_df, {"a": 1, None: 1, "absent": 5}, budget=9).draws
    assert sort_rows(
        draws_df.select("doc_id", "size", "taken_for").collect()
    ) == sort_rows(
        [
            (1, 0, []),
            (2, 0, []),
            (3, 200_000, ["a", "a"]),
            (4, 2, []),
            (None, 3, [None, None]),
        ]
    )
    assert queries.plan_standard_mix(table(spark, [], schema)).draws.count() == 0


def test_source_mix_query_weights_sources_in_name_order_with_nulls_last(
    spark, tmp_path
):
    sizes = {"B": 10, "a": 100, "é": 100, None: 190}
    sources = [source for source, size in sizes.items() for _ in range(size // 2)]
    rows = [(n, "two words", source) for n, source in enumerate(sources)]
    docs_df = table(spark, rows, "doc_id long, text string, source string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.source_mix(spark, str(tmp_path)).collect()
    assert len(actual) == len(rows) and all(row.taken <= 2 * row.size for row in actual)
    for source, target in {"B": 20, "a": 580 / 6, "é": 580 / 3, None: 290}.items():
        source_rows = [row for row in actual if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=1.5)
