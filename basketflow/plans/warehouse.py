"""Warehouse jobs: star schema load, sanity checks, features, model selection, anomaly scan and root cause analysis.

The jobs share state only through the tables of a single store, so each can be rerun independently.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.errors import BasketflowError
from basketflow.forecasting.department_trees import DEPARTMENT_BOOSTING
from basketflow.forecasting.tournament import Tournament
from basketflow.forecasting.trees import BoostingParams
from basketflow.functions.grading import is_high_severity
from basketflow.operators import checks, demand, entities, root_cause, series, splits
from basketflow.operators.star_schema import cast_raw_columns
from basketflow.plans import monitor
from basketflow.runtime import run_concurrently, materialize
from basketflow.sources.inputs import RawTables, Warehouse
from basketflow.sources.landing import LandingArea, export_csv
from basketflow.sources.tables import Table, TableStore

log = logging.getLogger(__name__)

STAR_SCHEMA = {
    entities.DEPARTMENTS.name: Table("dim_departments", "Departments as loaded."),
    entities.AISLES.name: Table("dim_aisles", "Aisles as loaded."),
    entities.PRODUCTS.name: Table("dim_products", "Products as loaded."),
    entities.ORDERS.name: Table("fact_orders", "Orders as loaded."),
    entities.ORDER_LINES.name: Table(
        "fact_order_items", "The lines of prior and train orders as loaded."
    ),
}
CHECK_RESULTS = Table("warehouse_checks", "The latest results of the sanity checks.")
FEATURES = Table(
    "daily_department_features",
    "Lag, rolling and calendar features per department and steady day.",
)
LEADERBOARD = Table(
    "model_leaderboard", "Both models' test errors and the champion, per department."
)
CHAMPION_MODELS = Table(
    "champion_models", "The parameters of each department's champion model."
)
SKIPPED_DEPARTMENTS = Table(
    "skipped_departments", "Departments whose history is too short for the tournament."
)
INVESTIGATIONS = Table(
    "investigations", "The likely cause and a report for each department now at HIGH."
)

STAGES = ("load", "checks", "features", "tournament", "scan", "investigate")
EXPORTS_FOLDER = "exports"


def _export_table(store: TableStore, table: Table) -> None:
    export_location = export_csv(
        store.read(table.name), store.location / EXPORTS_FOLDER / table.name
    )
    log.info("Exported %s as CSV to %s", table.name, export_location.path)


def load(store: TableStore, landing_path: str) -> dict[str, int]:
    """Overwrite the five typed tables from the landing CSV files, keeping every row, and return their row counts."""
    landing = LandingArea(store.spark, landing_path)
    landing.require_complete()
    raw_tables = RawTables(landing.read)

    def load_entity(entity: entities.Entity) -> None:
        store.replace(
            STAR_SCHEMA[entity.name],
            cast_raw_columns(entity, getattr(raw_tables, entity.name)),
        )

    run_concurrently(
        store.spark, (partial(load_entity, entity) for entity in entities.ENTITIES)
    )
    return store.report_row_counts(table.name for table in STAR_SCHEMA.values())


def run_sanity_checks(store: TableStore, warehouse: Warehouse) -> DataFrame:
    """Run the sanity checks, log the outcome and return ``name, observed, passed``. Failures are non-blocking."""
    results_df = store.replace(CHECK_RESULTS, checks.warehouse_sanity_checks(warehouse))
    failures = [
        f"{row.check_name} ({row.observed:.0f} rows)"
        for row in results_df.filter("NOT passed").collect()
    ]
    log.info(
        "Warehouse checks: %s",
        f"failed {', '.join(failures)}" if failures else "all passed",
    )
    return results_df.select(
        F.col("check_name").alias("name"), F.col("observed").cast("bigint"), "passed"
    )


def build_features(store: TableStore, warehouse: Warehouse) -> DataFrame:
    """Build, write, export and return the daily demand features.

    Demand is aggregated by estimated order date and filtered to the steady-state window.
    """
    history_df = materialize(
        demand.department_series(warehouse).withColumnRenamed("y", "items")
    )
    window = series.find_steady_window(history_df, every_day=False)
    features_df = store.replace(
        FEATURES, series.build_reported_day_features(history_df, window)
    )

    def log_summary() -> None:
        date_range = F.concat_ws(" to ", F.min("ds"), F.max("ds"))
        num_rows, num_departments, period = history_df.agg(
            F.count("*"), F.count_distinct("department"), date_range
        ).first()
        num_dropped = num_rows - features_df.count()
        log.info("Demand of %d departments from %s", num_departments, period)
        log.info(
            "Steady from %s to %s; %d of %d rows dropped",
            window.start,
            window.end,
            num_dropped,
            num_rows,
        )

    run_concurrently(
        store.spark, [log_summary, partial(_export_table, store, FEATURES)]
    )
    return features_df


def select_champion_models(
    store: TableStore,
    features_df: DataFrame,
    departments_df: DataFrame | None = None,
    params: BoostingParams = DEPARTMENT_BOOSTING,
    is_split: bool = False,
) -> DataFrame:
    """Compare both models per department, write the champions' forecasts and parameters, and return the leaderboard.

    Pass ``departments_df`` to also report departments with no feature rows as skipped. Set ``is_split`` if
    ``features_df`` is already the materialized output of :func:`splits.split_each_department`, to avoid shuffling
    and materializing it again.
    """
    split_df = (
        features_df
        if is_split
        else materialize(splits.split_each_department(features_df))
    )
    tournament = Tournament.play(split_df, params)

    def write_leaderboard() -> DataFrame:
        leaderboard_df = store.replace(LEADERBOARD, tournament.leaderboard())
        _export_table(store, LEADERBOARD)
        return leaderboard_df

    def write_evaluation() -> None:
        store.replace(monitor.EVALUATION, tournament.champion_evaluation())

    def save_models() -> None:
        if (
            num_unsaved := store.replace(CHAMPION_MODELS, tournament.champion_models())
            .filter("NOT saved")
            .count()
        ):
            log.warning(
                "%d champion models could not be saved; see %s",
                num_unsaved,
                CHAMPION_MODELS.name,
            )

    def report_skipped() -> None:
        summary_df = splits.department_split_summary(
            split_df, split_df if departments_df is None else departments_df
        )
        skipped_df = store.replace(SKIPPED_DEPARTMENTS, summary_df.filter("skipped"))
        log.info(
            "%d departments have too little history; see %s",
            skipped_df.count(),
            SKIPPED_DEPARTMENTS.name,
        )

    return run_concurrently(
        store.spark, [write_leaderboard, write_evaluation, save_models, report_skipped]
    )[0]


def run_root_cause_analysis(store: TableStore, warehouse: Warehouse) -> DataFrame:
    """Write and return a root cause report for each department whose latest status is HIGH severity."""
    flagged_df = store.read(monitor.LATEST_STATUS.name).filter(is_high_severity())
    findings_df = root_cause.analyze_root_causes(
        flagged_df, demand.department_lines(warehouse), warehouse.products
    )
    return store.replace(INVESTIGATIONS, findings_df)


def run_stages(
    store: TableStore,
    stages: Iterable[str] = STAGES,
    landing_path: str | None = None,
    external_warehouse: Warehouse | None = None,
) -> None:
    """Run the given stages in order. ``external_warehouse``, if set, is used instead of the store's star schema."""
    for stage in stages:
        log.info("Warehouse stage %s", stage)
        warehouse = external_warehouse or Warehouse(store.read)
        match stage:
            case "load" if landing_path is None:
                raise BasketflowError("The load stage needs a landing path.")
            case "load":
                load(store, landing_path)
            case "checks":
                run_sanity_checks(store, warehouse)
            case "features":
                build_features(store, warehouse)
            case "tournament":
                select_champion_models(store, store.read(FEATURES.name))
            case "scan":
                monitor.run_scan(store, store.read(monitor.EVALUATION.name))
            case "investigate":
                run_root_cause_analysis(store, warehouse)
            case _:
                raise ValueError(f"Unknown stage {stage!r}; the stages are {STAGES}")
