"""Main pipeline: build features, segments, the target list and reports from three extracts.

Each stage reads its upstream tables and writes one output table with its related reports. It then
records its lineage (input versions and settings) so that later runs can reuse the output.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import features, reports, segments, targeting, validation
from ringworthy.runtime.scratch import materialize
from ringworthy.runtime.session import run_concurrently
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources import extracts, schemas
from ringworthy.sources.warehouse import MissingTableError, Warehouse

INPUT_TABLES = {
    "customers": schemas.CUSTOMERS,
    "accounts": schemas.ACCOUNTS,
    "transactions": schemas.TRANSACTIONS,
}
DERIVED_TABLES = ("customer_features", "customer_segments", "target_list")
MAIN_TABLES = (*INPUT_TABLES, *DERIVED_TABLES)


class InvalidTargetListError(ValueError):
    """Raised when the target list contains a duplicate or non-contactable customer."""


def _store_row_counts(warehouse: Warehouse, settings: Settings) -> DataFrame:
    tables = {table: warehouse.read(table) for table in INPUT_TABLES}
    return warehouse.write("reports/row_counts", reports.table_counts(tables))


def _store_prebuilt_features(warehouse: Warehouse, built: DataFrame) -> DataFrame:
    stored = warehouse.write("customer_features", built)
    warehouse.write("reports/feature_summary", reports.feature_summary(stored))
    return stored


def _store_features(warehouse: Warehouse, settings: Settings) -> DataFrame:
    features_df = features.customer_features(
        *map(warehouse.read, INPUT_TABLES), settings
    )
    return _store_prebuilt_features(warehouse, features_df)


def _store_segments(warehouse: Warehouse, settings: Settings) -> DataFrame:
    segments_df = segments.customer_segments(
        warehouse.read("customer_features"), settings.thresholds
    )
    stored, _ = warehouse.write_all(
        {
            "customer_segments": segments_df,
            "reports/segment_summary": reports.segment_summary(segments_df),
        }
    )
    warehouse.remember("segment_thresholds", asdict(settings.thresholds))
    return stored


def _store_targets(warehouse: Warehouse, settings: Settings) -> DataFrame:
    segments_df = warehouse.read("customer_segments")
    rules = settings.targeting
    targets_df = materialize(targeting.target_list(segments_df, rules))
    if violation := targeting.find_list_violations(
        targets_df, segments_df, rules
    ).first():
        raise InvalidTargetListError(
            f"the list was not stored because of {violation.asDict()}"
        )
    stored, *_ = warehouse.write_all(
        {
            "target_list": targets_df,
            "reports/call_list": targeting.call_list(targets_df),
            "reports/reason_summary": reports.reason_summary(targets_df),
            "reports/reason_validation": validation.reason_validation(targets_df),
        }
    )
    return stored


def _store_ranking(warehouse: Warehouse, settings: Settings) -> DataFrame:
    return warehouse.write(
        "ranked_list", targeting.ranked_list(warehouse.read("target_list"))
    )


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its input tables, the settings it depends on and its build function."""

    inputs: tuple[str, ...]
    settings: tuple[str, ...]
    build: Callable[[Warehouse, Settings], DataFrame]


STAGES = {
    "reports/row_counts": Stage(tuple(INPUT_TABLES), (), _store_row_counts),
    "customer_features": Stage(
        tuple(INPUT_TABLES), ("as_of", "window_days", "net_flow_days"), _store_features
    ),
    "customer_segments": Stage(
        ("customer_features",), ("thresholds",), _store_segments
    ),
    "target_list": Stage(("customer_segments",), ("targeting",), _store_targets),
    "ranked_list": Stage(("target_list",), (), _store_ranking),
}


def load_stored_settings(warehouse: Warehouse) -> Settings:
    """Load the run settings from ``warehouse``, or the defaults if none are stored."""
    return Settings.from_dict(warehouse.recall("settings") or {})


def _read_stage_metadata(warehouse: Warehouse, table: str) -> dict | None:
    """Read a completed stage's metadata.

    It is stored in the table directory, so overwriting the table deletes it first.
    """
    return warehouse.recall(f"{table}/_stage")


def is_finished(warehouse: Warehouse, table: str = "ranked_list") -> bool:
    """Return whether the stage for ``table`` (by default the final stage) has completed."""
    return _read_stage_metadata(warehouse, table) is not None


def mark_built(warehouse: Warehouse, table: str, lineage: dict) -> None:
    """Mark a table as complete. Raw extract copies use the source fingerprint as their build ID."""
    build_id = lineage.get("files") or uuid4().hex
    warehouse.remember(f"{table}/_stage", {"build_id": build_id, "basis": lineage})


def _build_or_reuse(
    warehouse: Warehouse,
    table: str,
    lineage: dict,
    build: Callable[[], object],
    resume: bool,
) -> str:
    metadata = _read_stage_metadata(warehouse, table)
    if resume and metadata and metadata["basis"] == lineage:
        return "reused"
    build()
    mark_built(warehouse, table, lineage)
    return "built"


def load(
    warehouse: Warehouse,
    data_dir: str,
    settings: Settings = DEFAULTS,
    resume: bool = False,
    tables: Collection[str] = INPUT_TABLES,
) -> dict[str, str]:
    """Load the three extracts unchanged and store the settings for downstream stages.

    All three are validated before anything is written. Returns 'built' or 'reused' for each table.
    """
    spark = warehouse.spark
    source_dfs = Bank(spark, data_dir).main_extracts

    def load_table(table: str) -> str:
        lineage = {"files": extracts.fingerprint(spark, data_dir, INPUT_TABLES[table])}
        write = partial(warehouse.write, table, source_dfs[table])
        return _build_or_reuse(warehouse, table, lineage, write, resume)

    warehouse.remember("settings", settings.to_dict())
    return dict(
        zip(
            tables,
            run_concurrently(spark, *(partial(load_table, table) for table in tables)),
        )
    )


def run_stage(
    warehouse: Warehouse,
    table: str,
    settings: Settings | None = None,
    resume: bool = False,
) -> str:
    """Run a single stage from ``STAGES`` using the stored tables and settings.

    If ``settings`` is given, only the fields the stage depends on are applied and stored.
    """
    stage, lineage = STAGES[table], {}
    for name in stage.inputs:
        if (metadata := _read_stage_metadata(warehouse, name)) is None:
            raise MissingTableError(
                f"{table} needs {name}, whose stage has not finished"
            )
        lineage[name] = metadata["build_id"]
    config = load_stored_settings(warehouse).to_dict()
    if settings is not None:
        config |= {name: settings.to_dict()[name] for name in stage.settings}
        warehouse.remember("settings", config)
    lineage |= {name: config[name] for name in stage.settings}
    build = partial(stage.build, warehouse, Settings.from_dict(config))
    return _build_or_reuse(warehouse, table, lineage, build, resume)


def _build_features_from_extracts(
    warehouse: Warehouse, data_dir: str, settings: Settings, resume: bool
) -> None:
    """Build features without copying the extracts, recording the same lineage as a full run."""
    bank = Bank(warehouse.spark, data_dir, settings)
    config = settings.to_dict()
    features_df, fingerprints = run_concurrently(
        bank.spark,
        lambda: bank.features,
        partial(extracts.fingerprints, bank.spark, data_dir, *INPUT_TABLES.values()),
    )
    lineage = dict(zip(INPUT_TABLES, fingerprints))
    lineage |= {name: config[name] for name in STAGES["customer_features"].settings}
    warehouse.remember("settings", config)
    build = partial(_store_prebuilt_features, warehouse, features_df)
    _build_or_reuse(warehouse, "customer_features", lineage, build, resume)


def build_up_to(
    warehouse: Warehouse, table: str, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Rebuild the features, segments or target list, plus any missing or stale upstream tables.

    Stored settings apply by default. A field in ``settings`` overrides the stored value only if it
    belongs to the table's own stage or differs from the default. This prevents a default value
    from resetting the as-of date of the stored features.
    """
    config = load_stored_settings(warehouse).to_dict()
    defaults = DEFAULTS.to_dict()
    for name, value in (settings.to_dict() if settings else {}).items():
        if name in STAGES[table].settings or value != defaults[name]:
            config[name] = value
    first, *downstream = DERIVED_TABLES[: DERIVED_TABLES.index(table) + 1]
    _build_features_from_extracts(
        warehouse, data_dir, Settings.from_dict(config), resume=first != table
    )
    for stage in downstream:
        run_stage(warehouse, stage, resume=stage != table)
    return warehouse.read(table)


def load_stored_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the stored tables and four derived views, keyed by name.

    The views are ``contactable``, ``candidate_reasons`` and the single-row ``params`` and
    ``segment_thresholds``. All use the stored settings.
    """
    settings = load_stored_settings(warehouse)
    segments_df = warehouse.read("customer_segments")

    def create_single_row_df(**values: object) -> DataFrame:
        cols = (
            F.lit(v).cast("long") if isinstance(v, int) else F.lit(v)
            for v in values.values()
        )
        return warehouse.spark.range(1, numPartitions=1).select(*cols).toDF(*values)

    existing_tables = filter(warehouse.has, (*MAIN_TABLES, "ranked_list"))
    return {table: warehouse.read(table) for table in existing_tables} | {
        "contactable": targeting.contactable(segments_df, settings.targeting),
        "candidate_reasons": targeting.candidate_reasons(
            segments_df, settings.targeting
        ),
        "params": create_single_row_df(as_of_date=settings.as_of),
        "segment_thresholds": create_single_row_df(**asdict(settings.thresholds)),
    }


def register_views(warehouse: Warehouse) -> None:
    """Register the results of ``load_stored_views`` as temporary views for Spark SQL."""
    for name, df in load_stored_views(warehouse).items():
        df.createOrReplaceTempView(name)


def run(
    warehouse: Warehouse,
    data_dir: str,
    settings: Settings = DEFAULTS,
    resume: bool = False,
) -> dict[str, str]:
    """Run all stages in order and return 'built' or 'reused' for each table.

    With ``resume``, completed stages are skipped unless their inputs or settings have changed.
    Rebuilding a stage invalidates all downstream stages.
    """
    actions = load(warehouse, data_dir, settings, resume)
    for table in STAGES:
        actions[table] = run_stage(warehouse, table, resume=resume)
    register_views(warehouse)
    return actions


def load_bank_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the customer, account and ledger extracts into the warehouse and return row counts."""
    warehouse = Warehouse(spark, output_dir)
    load(warehouse, data_dir, settings)
    run_stage(warehouse, "reports/row_counts")
    return warehouse.read("reports/row_counts")


def customer_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and write the feature table and its summary directly from the extracts."""
    warehouse = Warehouse(spark, output_dir)
    return cast_decimals_to_double(
        build_up_to(warehouse, "customer_features", data_dir, settings)
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Segment customers from the stored features; write the segments, thresholds and summary."""
    warehouse = Warehouse(spark, output_dir)
    return cast_decimals_to_double(
        build_up_to(warehouse, "customer_segments", data_dir, settings)
    )


def target_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Write the scored target list and reports from the stored segments; register audit views."""
    warehouse = Warehouse(spark, output_dir)
    targets = build_up_to(warehouse, "target_list", data_dir, settings)
    register_views(warehouse)
    return cast_decimals_to_double(targets)


def outreach_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild every table and report from the extracts, and return the full ranked list."""
    warehouse = Warehouse(spark, output_dir)
    run(warehouse, data_dir, settings)
    return cast_decimals_to_double(warehouse.read("ranked_list"))


def outreach_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Resume or update the run in ``output_dir``; return table reuse status and control totals.

    If ``settings`` is omitted, the settings stored by the previous run are used.
    """
    warehouse = Warehouse(spark, output_dir)
    actions = run(
        warehouse, data_dir, settings or load_stored_settings(warehouse), resume=True
    )
    tables = {table: warehouse.read(table) for table in MAIN_TABLES}
    return cast_decimals_to_double(reports.compute_control_totals(tables, actions))
