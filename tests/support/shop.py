"""Synthetic test data for a small shop: CSV export, raw tables, lakehouse and demand history."""

from __future__ import annotations

import csv
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from basketflow import cli
from basketflow.plans.lakehouse.layout import Lakehouse
from basketflow.runtime import create_small_df
from basketflow.sources.inputs import DEMAND_HISTORY, FORECAST_FEED, SCHEMAS, RawTables
from basketflow.sources.landing import (
    AISLES,
    DEPARTMENTS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    SOURCES,
    TRAIN_LINES,
)

Export = dict[str, list[tuple]]

FIRST_LOAD_TIME = datetime(2025, 1, 6, 5)
START_DATE = date(2024, 1, 1)


def day(offset: int) -> date:
    return START_DATE + timedelta(offset)


def make_catalogue() -> Export:
    """Build three departments, four aisles and twelve products; product ``n`` is in department ``n % 3 + 1``."""
    return {
        DEPARTMENTS.table: [("1", "fruit"), ("2", "bread"), ("3", "tea")],
        AISLES.table: [
            (str(aisle_id), f"aisle {aisle_id}") for aisle_id in range(1, 5)
        ],
        PRODUCTS.table: [
            (str(n), f'Item {n}, "large"', str(n % 4 + 1), str(n % 3 + 1))
            for n in range(1, 13)
        ],
    }


def make_clean_export(num_customers: int = 60, orders_per_customer: int = 40) -> Export:
    """Build an export with only valid rows and enough history for model training."""
    rng, order_ids = random.Random(1), count(1)
    export = make_catalogue() | {
        ORDERS.table: [],
        PRIOR_LINES.table: [],
        TRAIN_LINES.table: [],
    }
    lines_by_eval_set = {
        "prior": export[PRIOR_LINES.table],
        "train": export[TRAIN_LINES.table],
        "test": [],
    }
    for customer_id in range(1, num_customers + 1):
        gaps = [None, *rng.choices(range(3, 10), k=orders_per_customer - 1)]
        eval_sets = ["prior"] * (orders_per_customer - 1) + [
            "train" if customer_id % 2 else "test"
        ]
        weekday = customer_id
        for order_number, (gap, eval_set, order_id) in enumerate(
            zip(gaps, eval_sets, order_ids, strict=False), start=1
        ):
            weekday = (weekday + (gap or 0)) % 7
            hour = f"{rng.randrange(24):02d}"
            export[ORDERS.table].append(
                (
                    order_id,
                    customer_id,
                    eval_set,
                    order_number,
                    weekday,
                    hour,
                    gap and f"{gap}.0",
                )
            )
            basket = enumerate(rng.sample(range(1, 13), rng.randint(1, 6)), start=1)
            lines_by_eval_set[eval_set] += [
                (order_id, product_id, position, rng.randrange(2))
                for position, product_id in basket
            ]
    return export


def write_csv(path: Path, header: Sequence[str], rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])


def write_landing_files(export: Export, landing_dir: Path) -> str:
    """Write the export as CSV files and return the landing path."""
    for table_name, rows in export.items():
        write_csv(
            landing_dir / SOURCES[table_name].file_name,
            SOURCES[table_name].columns,
            rows,
        )
    return str(landing_dir)


def make_raw_rows(rows: Iterable[Sequence], week: int = 0) -> list[tuple]:
    """Convert non-null values to strings and append the lineage columns for the given weekly batch."""
    lineage = f"week-{week}.csv", FIRST_LOAD_TIME + timedelta(weeks=week)
    return [
        (*(None if value is None else str(value) for value in row), *lineage)
        for row in rows
    ]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, SCHEMAS[name])


def raw_tables(spark: SparkSession, *exports: Export) -> RawTables:
    """Build the raw tables, loading each export as a consecutive weekly batch."""

    def read_table(name: str) -> DataFrame:
        batches = (
            make_raw_rows(export.get(name, []), week)
            for week, export in enumerate(exports)
        )
        return table(spark, name, [row for batch in batches for row in batch])

    return RawTables(read_table)


def lakehouse(spark: SparkSession, base_dir: Path) -> Lakehouse:
    """Create an empty lakehouse that uses the directory name as its schema prefix."""
    return Lakehouse(
        spark, str(base_dir / "lakehouse"), schema_prefix=f"{base_dir.name}_"
    )


def run_command(lakehouse: Lakehouse, *args: str) -> int:
    """Run a CLI command against the lakehouse and return its exit code."""
    return cli.main(
        [*args, "--root", lakehouse.root, "--schema-prefix", lakehouse.schema_prefix],
        lakehouse.spark,
    )


def history(
    spark: SparkSession, series: Mapping[str, Iterable[int | None]]
) -> DataFrame:
    """Build a demand history from each department's daily item counts, starting at day 0 and skipping None values."""
    rows = [
        (day(n), name, y)
        for name, values in series.items()
        for n, y in enumerate(values)
        if y is not None
    ]
    return table(spark, DEMAND_HISTORY, rows)


def generate_seasonal_demand(num_days: int, base_level: int, seed: int) -> list[int]:
    """Generate noisy daily demand around ``base_level`` with a 50% uplift on weekends."""
    rng = random.Random(seed)
    return [
        round(base_level * (1.5 if n % 7 >= 5 else 1) * rng.uniform(0.8, 1.2))
        for n in range(num_days)
    ]


def make_evaluation_rows(
    rows: Iterable[tuple[str, int, float | None, float | None]],
) -> list[tuple]:
    """Build forecast feed rows from ``(department, day offset, actual, forecast)`` tuples."""
    return [
        (name, day(offset), actual, forecast, "trend_weekly")
        for name, offset, actual, forecast in rows
    ]


def evaluation(
    spark: SparkSession, rows: Iterable[tuple[str, int, float | None, float | None]]
) -> DataFrame:
    return table(spark, FORECAST_FEED, make_evaluation_rows(rows))
