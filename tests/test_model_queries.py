"""The queries that fit a model. SQL fixes their rows and inputs; their forecasts must agree with each other."""

import json
import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from basketflow.forecasting import shared_model
from basketflow.operators.series import SHARED_FEATURES
from basketflow.queries import (
    forecasts,
    forecasts_sql,
    lakehouse,
    lakehouse_sql,
    warehouse,
    warehouse_sql,
)
from basketflow.queries.shared_sql import ERROR_METRICS_SQL, DEVIATION_SEVERITY_SQL
from basketflow.runtime import run_concurrently
from basketflow.sources.inputs import DEMAND_HISTORY, ParquetFolder
from tests.support.answers import assert_same_rows, duckdb_answer
from tests.support.odd_tables import write_edge_case_tables

QUERIES = [
    forecasts.global_boosted_forecast,
    forecasts.forecast_champion_metrics,
    forecasts.feature_importance,
    forecasts.forecast_run_log,
    forecasts.saved_model_scoring,
    forecasts.recursive_demand_forecast,
    forecasts.forecast_and_anomalies,
    forecasts.stored_champion_new_days,
    forecasts.department_boosted_forecast,
    forecasts.trend_weekly_forecast,
    forecasts.model_tournament,
    forecasts.champion_evaluation,
    forecasts.saved_champion_scoring,
    warehouse.warehouse_run_all,
    warehouse.agent_investigation,
    lakehouse.lakehouse_dashboard_datasets,
]
SHARED_MODEL_SELECTION_SQL = """
WITH entries AS (UNPIVOT global_boosted_forecast ON boosted_trees, seasonal_naive INTO NAME model VALUE forecast),
champion AS (SELECT model FROM entries GROUP BY model ORDER BY avg((forecast - actual) ** 2), model LIMIT 1)"""
DEPARTMENT_MODEL_SELECTION_SQL = """
WITH entries AS (
    SELECT *, 'trend_weekly' AS model FROM trend_weekly_forecast
    UNION ALL SELECT *, 'boosted_trees' FROM department_boosted_forecast
),
scores AS (
    SELECT department, model, count(*) AS test_rows, sqrt(avg((forecast - actual) ** 2)) AS rmse,
           avg(100 * abs(forecast - actual) / if(actual = 0, 1, actual)) AS mape
    FROM entries GROUP BY ALL
),
champions AS (SELECT DISTINCT ON (department) * FROM scores ORDER BY rmse, model DESC)"""


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_edge_case_tables(spark, tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="module")
def ask(spark, tables, tmp_path_factory):
    """Runs SQL over the results of ``QUERIES`` on the odd tables, each under the name of its query.

    The queries that train the shared model on the whole history share one fit of it.
    """
    folder = tmp_path_factory.mktemp("results")

    def store(query):
        pq.write_table(
            query(spark, tables).toArrow(), folder / f"{query.__name__}.parquet"
        )

    whole = ParquetFolder(spark, tables).read(DEMAND_HISTORY)
    train = shared_model.train

    def train_once(history, *settings):
        return (
            fit.result() if history.sameSemantics(whole) else train(history, *settings)
        )

    with ThreadPoolExecutor(1) as pool, pytest.MonkeyPatch.context() as patch:
        fit = pool.submit(train, whole)
        patch.setattr(shared_model, "train", train_once)
        run_concurrently(spark, (partial(store, query) for query in QUERIES))
    return partial(duckdb_answer, folder)


@pytest.mark.parametrize(
    "query",
    [
        "saved_model_scoring",
        "recursive_demand_forecast",
        "stored_champion_new_days",
        "saved_champion_scoring",
        "warehouse_run_all",
    ],
)
def test_forecasts_are_finite_and_never_negative(ask, query):
    values = ask(f"FROM {query}")["forecast"].to_numpy()

    assert np.isfinite(values).all() and values.min() >= 0


def test_the_saved_model_scores_every_row_as_a_fresh_fit_does(ask, tables):
    held_out = """
        SELECT department, ds, actual, forecast AS boosted_trees, baseline AS seasonal_naive
        FROM saved_model_scoring WHERE split = 'test'"""

    inputs = ask("SELECT * EXCLUDE (forecast) FROM saved_model_scoring")

    assert_same_rows(inputs, duckdb_answer(tables, forecasts_sql.SHARED_MODEL_ROWS))
    assert_same_rows(ask(held_out), ask("FROM global_boosted_forecast"))


def test_the_stored_champion_grades_exactly_the_new_days(ask, tables):
    new_days = f"""
        SELECT * EXCLUDE (split, first_day), first_day < min(ds) OVER () AS known
        FROM ({forecasts_sql.SHARED_MODEL_ROWS})
        JOIN (SELECT department, min(ds) AS first_day FROM demand_history GROUP BY ALL) USING (department)
        WHERE split = 'test'"""
    regraded = f"SELECT {DEVIATION_SEVERITY_SQL} FROM (SELECT actual, forecast FROM stored_champion_new_days)"

    inputs = ask(
        "SELECT department, ds, actual, baseline, known FROM stored_champion_new_days"
    )

    assert_same_rows(inputs, duckdb_answer(tables, new_days))
    assert_same_rows(
        ask("SELECT deviation_pct, severity FROM stored_champion_new_days"),
        ask(regraded),
    )
    assert not ask(
        "FROM stored_champion_new_days WHERE model = 'seasonal_naive' AND forecast <> baseline"
    )


def test_the_first_day_ahead_is_the_ordinary_forecast(ask):
    ordinary = (
        "SELECT department, ds, boosted_trees AS forecast FROM global_boosted_forecast"
    )

    first_day = ask(
        "SELECT department, ds, forecast FROM recursive_demand_forecast WHERE horizon = 1"
    )

    assert_same_rows(first_day, ask(f"{ordinary} QUALIFY ds = min(ds) OVER ()"))


def test_metrics_and_anomalies_follow_from_the_shared_forecasts(ask):
    metrics = f"""{SHARED_MODEL_SELECTION_SQL}
        SELECT coalesce(department, 'ALL') AS department, model, grouping(department) = 1 AS is_total,
               count(*) AS test_rows, min(ds) AS test_start, max(ds) AS test_end, {ERROR_METRICS_SQL},
               model = (FROM champion) AS is_champion
        FROM entries GROUP BY model, ROLLUP (entries.department)"""
    anomalies = f"""{SHARED_MODEL_SELECTION_SQL}
        SELECT department, ds, actual, forecast, model, {DEVIATION_SEVERITY_SQL}, ds = max(ds) OVER () AS is_latest
        FROM entries JOIN champion USING (model)"""

    assert_same_rows(ask("FROM forecast_champion_metrics"), ask(metrics))
    assert_same_rows(ask("FROM forecast_and_anomalies"), ask(anomalies))


def test_departments_that_share_a_key_keep_their_own_rows_in_the_run_log(ask):
    scored = ask(
        "FROM forecast_champion_metrics WHERE model = 'boosted_trees' AND NOT is_total AND mape IS NOT NULL"
    )

    logged = ask("FROM forecast_run_log WHERE department IS NOT NULL").to_pylist()

    expected = {row["department"]: row["mape"] for row in scored.to_pylist()}
    assert {row["department"]: row["metric_value"] for row in logged} == pytest.approx(
        expected
    )
    assert len({row["name"] for row in logged}) < len(logged)
    for row in logged:
        assert (
            row["name"]
            == "mape_" + "_".join(re.findall("[A-Za-z0-9]+", row["department"])).lower()
        )


def test_every_feature_is_ranked_by_its_share(ask):
    ranking = ask(
        "FROM feature_importance ORDER BY importance DESC, feature"
    ).to_pydict()

    assert sorted(ranking["feature"]) == sorted(SHARED_FEATURES)
    assert ranking["position"] == list(range(1, 12)) and sum(
        ranking["importance"]
    ) == pytest.approx(1)


def test_the_tournament_follows_from_the_two_models_forecasts(ask, tables):
    evaluation = f"{DEPARTMENT_MODEL_SELECTION_SQL} FROM entries SEMI JOIN champions USING (department, model)"
    leaderboard = f"""{DEPARTMENT_MODEL_SELECTION_SQL}
        SELECT department, c.test_rows, round(t.rmse, 2) AS trend_rmse, round(t.mape, 1) AS trend_mape,
               round(b.rmse, 2) AS boosted_rmse, round(b.mape, 1) AS boosted_mape,
               c.model AS champion, round(c.rmse, 2) AS champion_rmse
        FROM champions c JOIN scores t USING (department) JOIN scores b USING (department)
        WHERE t.model = 'trend_weekly' AND b.model = 'boosted_trees'"""
    rescored = "FROM saved_champion_scoring SEMI JOIN champion_evaluation USING (department, ds)"

    inputs = ask("SELECT * EXCLUDE (forecast, model) FROM champion_evaluation")

    assert_same_rows(inputs, duckdb_answer(tables, forecasts_sql.DEPARTMENT_TEST_ROWS))
    assert_same_rows(ask("FROM champion_evaluation"), ask(evaluation))
    assert_same_rows(ask(rescored), ask(evaluation))
    assert_same_rows(ask("FROM model_tournament"), ask(leaderboard))


def test_the_warehouse_chain_grades_the_last_fifth_of_each_department(ask, tables):
    test_days = f"""
        SELECT department, ds, y::DOUBLE AS actual, ds = max(ds) OVER own AS is_latest
        FROM ({warehouse_sql.WAREHOUSE_FEATURE_BUILD})
        WINDOW own AS (PARTITION BY department)
        QUALIFY count(*) OVER own > 20 AND row_number() OVER (own ORDER BY ds) > 4 * count(*) OVER own // 5"""
    regraded = f"SELECT {DEVIATION_SEVERITY_SQL} FROM (SELECT actual, forecast FROM warehouse_run_all)"

    days = ask("SELECT department, ds, actual, is_latest FROM warehouse_run_all")

    assert_same_rows(days, duckdb_answer(tables, test_days))
    assert_same_rows(
        ask("SELECT deviation_pct, severity FROM warehouse_run_all"), ask(regraded)
    )


def test_each_department_at_high_gets_a_report(ask):
    figures = "SELECT department, ds, actual, forecast, deviation_pct"

    reported = ask(
        f"{figures} FROM agent_investigation WHERE contains(report, department)"
    )

    assert len(reported) > 0
    assert_same_rows(
        reported,
        ask(f"{figures} FROM warehouse_run_all WHERE is_latest AND severity = 'HIGH'"),
    )


def test_dashboard_records_give_back_the_gold_rows(ask, tables):
    records = ask("FROM lakehouse_dashboard_datasets").to_pylist()
    top_products = duckdb_answer(tables, lakehouse_sql.GOLD_TOP_PRODUCTS_BY_DEPARTMENT)

    served = [
        json.loads(row["record"]) for row in records if row["dataset"] == "top_products"
    ]

    assert_same_rows(pa.Table.from_pylist(served, top_products.schema), top_products)
    assert {row["page"] for row in records} == {
        "overview",
        "shopping_patterns",
        "forecasts",
        "data_quality",
    }
