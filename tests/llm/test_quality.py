from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
import pytest

from ringworthy.llm import queries
from ringworthy.llm.common import ragged
from ringworthy.llm.common.words import RaggedArray
from ringworthy.llm.quality.classifier import (
    QualityModel,
    fit_quality_model,
    grade_documents,
)
from ringworthy.llm.quality.ordinal import fit_cumulative_link, logistic
from tests.llm.corpus import generate_text, table

RATING_SCHEMA = "doc_id long, grade double"


def test_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(10)
    features = rng.random((20_000, 30)) < 0.2
    weights = np.zeros(30)
    thresholds = [-1.0, 0.5, 2.0]
    weights[:3] = 2.0, -1.5, 0.7
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    sparse_features = RaggedArray(
        np.nonzero(features)[1], ragged.lengths_to_offsets(features.sum(axis=1))
    )
    active_features, fitted_weights, fitted_thresholds = fit_cumulative_link(
        sparse_features, ranks, penalty=1.0
    )
    assert np.bincount(active_features, fitted_weights, 30) == pytest.approx(
        weights, abs=0.12
    )
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.12)
    assert fit_cumulative_link(sparse_features, ranks, penalty=150.0)[0].tolist() == [
        0,
        1,
        2,
    ]


def test_expected_grade_and_tail_probability_are_derived_from_thresholds(spark):
    keyword_by_grade = {1.0: "dreadful", 2.0: "", 5.0: "superb"}
    rows = [
        (n, f"{generate_text(n, 30)} {[*keyword_by_grade.values()][n % 3]}")
        for n in range(330)
    ]
    ratings_df = table(
        spark, [(n, [*keyword_by_grade][n % 3]) for n in range(300)], RATING_SCHEMA
    )
    model = fit_quality_model(table(spark, rows), ratings_df, max_ratings=240)
    assert model == fit_quality_model(
        table(spark, rows[::-1]), ratings_df, max_ratings=240
    )
    reloaded_model = QualityModel(**json.loads(json.dumps(asdict(model))))
    for row in grade_documents(
        table(spark, rows[300:]), reloaded_model, min_grade=2
    ).collect():
        grade_probs = np.diff([0, *logistic(np.array(model.thresholds) - row.score), 1])
        assert grade_probs.argmax() == row.doc_id % 3 and row.selected == (
            row.doc_id % 3 > 0
        )
        assert row.expected_grade == pytest.approx(grade_probs @ [*keyword_by_grade])
        assert row.tail_probability == pytest.approx(1 - grade_probs[0])


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (3, "b"),
        (None, generate_text(1, 200_000)),
    ]
    docs_df = table(spark, rows)
    ratings = [(3, 4.0), (3, 4.0), (1, 4.0), (2, None), (None, 0.0), (9, 1.0)]
    model = fit_quality_model(docs_df, table(spark, ratings, RATING_SCHEMA))
    graded_rows = grade_documents(docs_df, model, min_grade=4).collect()
    assert len(graded_rows) == len(rows) and {
        row.expected_grade for row in graded_rows
    } == {4}
    assert {row.doc_id for row in graded_rows if not row.selected} == {1, 2}

    untrained_model = fit_quality_model(
        table(spark, []), table(spark, [], RATING_SCHEMA)
    )
    ungraded_rows = grade_documents(docs_df, untrained_model, min_grade=1).collect()
    assert {row[2:] for row in ungraded_rows} == {(None, None, False)}
    assert grade_documents(table(spark, []), model, 1).count() == 0


def test_grades_held_out_documents_accurately(spark, large_dir):
    docs_df = queries.read_table(spark, large_dir, "documents")
    ratings_df = queries.labels_to_ratings(
        queries.read_table(spark, large_dir, "labels")
    )
    model = fit_quality_model(docs_df, ratings_df.where("doc_id < 7000"))
    graded_df = grade_documents(docs_df.where("doc_id >= 7000"), model, queries.GOOD)
    means_by_grade = (
        graded_df.join(ratings_df, "doc_id").toPandas().groupby("grade").mean()
    )
    assert means_by_grade.expected_grade.is_monotonic_increasing
    assert means_by_grade.selected[queries.GOOD] > 0.98
    assert (
        means_by_grade.selected[queries.POOR] < 0.25
        and means_by_grade.selected[queries.TOXIC] < 0.3
    )
