"""Check that every job with an exact result matches its reference SQL query."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from ringworthy import catalog
from ringworthy.statements import load_statement
from tests.helpers import get_executed_plan, collect_rows

JOBS = catalog.discover_jobs()

REFERENCE_SQL_ALIASES = {
    "load_bank_tables": "table_counts",
    "outreach_full_run": "ranked_list",
    "features_incremental_refresh": "customer_features",
}
# Sampling, approximate and ML jobs, as well as resumed or incremental runs, are tested separately.
JOBS_WITHOUT_REFERENCE_SQL = {
    "approx_active_customers",
    "approx_amount_quantiles",
    "approx_feature_quantiles",
    "attrition_model",
    "behaviour_clusters",
    "call_uplift_model",
    "class_range_values",
    "holdout_assignment",
    "inflow_forecast",
    "learned_reason_rules",
    "lookalike_customers",
    "model_reason_codes",
    "observed_churn_model",
    "outreach_resume",
    "outreach_update_run",
    "product_take_up_model",
    "profile_classifier",
    "random_attributes",
    "reason_lift_intervals",
    "sampled_fanout",
    "stratified_thinning",
    "weighted_assignment",
}
CROSS_JOIN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin")


class Run(NamedTuple):
    data_dir: str
    types: dict[str, str]
    rows: list[tuple]


def assert_no_cross_joins(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert not any(operator in plan for operator in CROSS_JOIN_OPERATORS), plan


@pytest.fixture(scope="module")
def runs(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[str, list[Future]]]:
    """Run the selected jobs on each dataset concurrently, as small jobs leave most cores idle."""

    def run_job(name: str, data_dir: str) -> Run:
        result_df = JOBS[name](spark, data_dir)
        assert_no_cross_joins(result_df)
        return Run(data_dir, dict(result_df.dtypes), collect_rows(result_df))

    def write_with_plan_check(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_no_cross_joins(writer._df)
        original_write(writer, *args, **kwargs)

    def get_data_dirs(name: str) -> list[str]:
        return [empty_dir, awkward_dir] + (
            [] if name in JOBS_WITHOUT_REFERENCE_SQL else [sample_dir]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    original_write = DataFrameWriter.parquet
    # A job that writes its result returns only a file scan, so check its plan at write time.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_with_plan_check)
        yield {
            name: [
                pool.submit(run_job, name, data_dir) for data_dir in get_data_dirs(name)
            ]
            for name in (item.callspec.params["name"] for item in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(JOBS_WITHOUT_REFERENCE_SQL))
def test_jobs_without_reference_sql_preserve_schema_on_empty_input(name, runs):
    empty_run, edge_case_run = (future.result() for future in runs[name])
    assert edge_case_run.rows
    assert empty_run.types == edge_case_run.types
