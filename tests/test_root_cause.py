"""Tests that root cause analysis attributes injected deviations to the correct cause."""

from collections import Counter
from itertools import count

from basketflow.operators import anomalies, demand, root_cause
from basketflow.queries import monitoring
from basketflow.runtime import create_small_df
from tests.support import shop
from tests.support.answers import collect_row_counts
from tests.support.shop import day

LINE_SCHEMA = "department string, ds date, order_id bigint, order_hour int, product_id bigint, is_reordered int"
FLAGGED_DAY = 28


def make_baskets(num_orders, basket_size):
    """Return baskets with items distributed evenly across ten products."""
    return [
        [(order * basket_size + position) % 10 for position in range(basket_size)]
        for order in range(num_orders)
    ]


def test_identifies_root_cause_for_each_deviation_type(spark):
    baseline_baskets = make_baskets(10, 2)
    order_ids = count()
    scenarios = {
        "promotion": ([[*basket, 77] for basket in baseline_baskets], 20),
        "rush": (make_baskets(20, 2), 20),
        "small baskets": (make_baskets(10, 1), 20),
        "closed": ([], 20),
        "bad forecast": (baseline_baskets, 40),
    }
    lines = [
        (department, day(offset), order_id, 9, product_id, 1)
        for department, (flagged_baskets, _) in scenarios.items()
        for offset in range(FLAGGED_DAY + 1)
        for basket, order_id in zip(
            flagged_baskets if offset == FLAGGED_DAY else baseline_baskets,
            order_ids,
            strict=False,
        )
        for product_id in basket
    ]
    evaluation_rows = [
        (name, FLAGGED_DAY, sum(map(len, baskets)), forecast)
        for name, (baskets, forecast) in scenarios.items()
    ]
    products_df = shop.table(spark, "dim_products", [(77, "Mint tea", 1, 1)])

    findings = root_cause.analyze_root_causes(
        anomalies.scan_anomalies(shop.evaluation(spark, evaluation_rows)),
        create_small_df(spark, lines, LINE_SCHEMA),
        products_df,
    ).collect()

    assert {row.department: (row.cause, row.direction) for row in findings} == {
        "promotion": ("product", "above"),
        "rush": ("orders", "above"),
        "small baskets": ("basket_size", "below"),
        "closed": ("orders", "below"),
        "bad forecast": ("forecast", "below"),
    }
    for row in findings:
        assert row.report.endswith(
            root_cause.RECOMMENDED_ACTIONS[row.cause, row.direction]
        )
        assert ('"Mint tea" (product 77), by 10.0 items' in row.report) == (
            row.department == "promotion"
        )


def test_evidence_breaks_ties_by_lowest_value_and_ignores_nulls(spark):
    lines = [
        ("tea", day(0), 1, None, 5, None),
        ("tea", day(7), 2, None, 9, 1),
        ("tea", day(7), 2, None, 9, 2),
        ("tea", day(7), 3, 15, 4, None),
        ("tea", day(7), 4, 11, 4, 0),
        *[("tea", day(14), 5, 8, 4, 0)] * 5,
    ]

    evidence_df = root_cause.high_deviation_evidence(
        create_small_df(spark, lines, LINE_SCHEMA)
    )

    assert collect_row_counts(evidence_df) == Counter(
        [
            ("tea", day(0), 1, 0, 100, 1, 0, None, 5),
            ("tea", day(7), 4, 1, 300, 3, 75, 11, 4),
        ]
    )


def with_row_counter(df, accumulator):
    """Return the same rows as ``df``, adding the row count to ``accumulator`` each time they are computed."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def test_store_order_lines_are_joined_once(spark, tmp_path, monkeypatch):
    tables = {
        "store_order_items": [(1, 5, 1, 0), (2, 5, 1, 1), (2, 6, 2, 0)],
        "store_orders": [(1, day(0), 9), (2, day(7), 9)],
        "store_products": [(5, "Mint", "tea"), (6, "Sage", "tea")],
        "store_forecasts": [("tea", day(7), 1.0)],
    }
    for name, rows in tables.items():
        shop.table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    row_counter = spark.sparkContext.accumulator(0)
    original_join = demand.recorded_lines
    monkeypatch.setattr(
        demand,
        "recorded_lines",
        lambda *args: with_row_counter(original_join(*args), row_counter),
    )

    (finding,) = monitoring.store_deviation_causes(spark, str(tmp_path)).collect()

    assert (finding.actual, finding.mover_name, row_counter.value) == (2, "Sage", 3)


def test_evidence_input_is_computed_once(spark):
    lines_df = create_small_df(
        spark, [("tea", day(0), 1, 9, 5, 0), ("tea", day(1), 2, 9, 5, 1)], LINE_SCHEMA
    )
    row_counter = spark.sparkContext.accumulator(0)

    evidence = root_cause.high_deviation_evidence(
        with_row_counter(lines_df, row_counter)
    ).collect()

    assert (len(evidence), row_counter.value) == (2, 2)
