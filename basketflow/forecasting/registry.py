"""Model registry that stores versions of the shared model and tracks the champion."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.regression import GBTRegressionModel

from basketflow.errors import BasketflowError
from basketflow.forecasting.shared_model import SharedModel
from basketflow.forecasting.trees import BoostingParams
from basketflow.sources import versions
from basketflow.sources.files import Location

_TREES_DIR = "trees"
_CODES_DIR = "department_codes"


@dataclass(frozen=True)
class ModelRegistry:
    """A directory of numbered model versions. Earlier versions can still be loaded."""

    location: Location

    def save(self, model: SharedModel, run_id: str, champion: bool) -> int:
        """Save the model as a new version and return its number. It is promoted only if ``champion`` is true."""
        version_dir = versions.next_version_folder(self.location)
        model.trees.save((version_dir / _TREES_DIR).path)
        model.codes.write.parquet((version_dir / _CODES_DIR).path)
        metadata = {
            "features": model.features,
            "params": asdict(model.params),
            "base": model.base,
        }
        return versions.publish(
            version_dir, run_id=run_id, champion=champion, **metadata
        ).number

    def latest_version(self) -> int | None:
        return next(
            (version.number for version in versions.history(self.location)), None
        )

    def champion_version(self) -> int | None:
        """Return the latest version that beat its baseline, or ``None`` if there is none."""
        return next(
            (
                version.number
                for version in versions.history(self.location)
                if version.facts["champion"]
            ),
            None,
        )

    def load(self, number: int | None = None) -> SharedModel:
        """Load the given model version, defaulting to the champion."""
        target_number = self.champion_version() if number is None else number
        version = next(
            (
                version
                for version in versions.history(self.location)
                if version.number == target_number
            ),
            None,
        )
        if version is None:
            name = "champion model" if number is None else f"model version {number}"
            raise BasketflowError(f"There is no {name} in {self.location.path}.")
        return SharedModel(
            GBTRegressionModel.load((version.folder / _TREES_DIR).path),
            BoostingParams(**version.facts["params"]),
            version.facts["features"],
            self.location.spark.read.parquet((version.folder / _CODES_DIR).path),
            version.facts["base"],
        )
