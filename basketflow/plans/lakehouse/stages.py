"""Orchestration of the five lakehouse stages. Stages share only stored tables, so a run can start from any stage."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from basketflow.errors import BasketflowError
from basketflow.forecasting.shared_model import SHARED_BOOSTING
from basketflow.forecasting.trees import BoostingParams
from basketflow.operators.checks import GateThresholds
from basketflow.operators.series import HOLDOUT_DAYS
from basketflow.plans.lakehouse import bronze, forecast, gate, gold, silver
from basketflow.plans.lakehouse.layout import Lakehouse

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gate", "gold", "forecast")


def run_stages(
    lakehouse: Lakehouse,
    stages: Iterable[str] = STAGES,
    landing_path: str | None = None,
    limits: GateThresholds = GateThresholds(),
    holdout_days: int = HOLDOUT_DAYS,
    boosting: BoostingParams = SHARED_BOOSTING,
) -> None:
    """Run the given stages sequentially, stopping at the first failure and propagating its error."""
    for stage in stages:
        log.info("Run %s: stage %s", lakehouse.run_id, stage)
        match stage:
            case "bronze" if landing_path is None:
                raise BasketflowError("The bronze stage needs a landing path.")
            case "bronze":
                bronze.run(lakehouse, landing_path)
            case "silver":
                silver.run(lakehouse)
            case "gate":
                gate.run(lakehouse, limits)
            case "gold":
                gold.run(lakehouse)
            case "forecast":
                forecast.run(
                    lakehouse,
                    lakehouse.gold.read(gold.DAILY_DEMAND.name),
                    holdout_days,
                    boosting,
                )
            case _:
                raise ValueError(f"Unknown stage {stage!r}; the stages are {STAGES}")
