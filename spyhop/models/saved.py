"""Save and load a trained model with the metadata that downstream jobs need."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from spyhop.features.definitions import (
    Feature,
    load_definitions,
    get_feature_names,
    save_definitions,
)
from spyhop.features.primitives import Aggregation, Transform
from spyhop.models.explain import Bin, TrainingBins
from spyhop.models.forest import Forest
from spyhop.models.problems import Problem
from spyhop.periods import Grain
from spyhop.sources.files import Journal


@dataclass(frozen=True)
class Model:
    """A fitted forest and its feature definitions.

    Attributes:
        features: Definitions of the forest's inputs, most important first.
        importances: Their importances in the feature selection forest, fitted on all features.
        observed_days: Length of the training observation window; scoring must match it.
        bins: Training quartile bins, needed only to explain predictions.
        grain: Time grain of the training cohorts; scoring must match it.
    """

    features: Sequence[Feature]
    importances: Sequence[float]
    forest: Forest
    observed_days: int
    bins: TrainingBins | None = None
    grain: Grain = Grain.MONTH

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write a new version to ``folder`` and commit it as current once it is complete.

        A failed run therefore never pairs new features with an old forest.
        """
        journal = Journal(spark, f"{folder}/journal")
        version = journal.new_version()
        save_definitions(spark, f"{folder}/{version}/features.json", self.features)
        self.forest.save(spark, f"{folder}/{version}/forest")
        journal.append(
            {
                "version": version,
                "problem": self.forest.problem.value,
                "boosted": self.forest.boosted,
                "observed_days": self.observed_days,
                "grain": self.grain.value,
                "importances": list(self.importances),
                "bins": self.bins
                and {k: list(map(asdict, v)) for k, v in self.bins.items()},
            }
        )

    @staticmethod
    def current_version(spark: SparkSession, folder: str) -> str | None:
        """Return the version that :meth:`load` would read, or ``None`` if there is none."""
        entry = Journal(spark, f"{folder}/journal").last()
        return entry and entry["version"]

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        custom_primitives: Iterable[Transform | Aggregation] = (),
    ) -> Model:
        """Load the current model version from ``folder``."""
        entry = Journal(spark, f"{folder}/journal").last()
        if entry is None:
            raise FileNotFoundError(f"no model has been saved in {folder}")
        version_path = f"{folder}/{entry['version']}"
        features = load_definitions(
            spark, f"{version_path}/features.json", custom_primitives
        )
        problem = Problem(entry["problem"])
        boosted = entry.get("boosted", False)
        forest = Forest.load(
            spark,
            f"{version_path}/forest",
            problem,
            get_feature_names(features),
            boosted,
        )
        bins = entry["bins"] and {
            k: [Bin(**b) for b in v] for k, v in entry["bins"].items()
        }
        grain = Grain(entry.get("grain", Grain.MONTH))
        return cls(
            features, entry["importances"], forest, entry["observed_days"], bins, grain
        )
