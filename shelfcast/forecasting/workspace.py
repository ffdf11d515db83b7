"""Storage layout for the artifacts shared between the steps of a forecasting run."""

from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from shelfcast.sources import files


@dataclass(frozen=True)
class Workspace:
    """Artifact paths under the output directory of a forecasting run."""

    root: str

    @property
    def features(self) -> str:
        return f"{self.root}/features"

    @property
    def line_baseline(self) -> str:
        return f"{self.root}/line_baseline.json"

    @property
    def comparison(self) -> str:
        return f"{self.root}/model_comparison"

    @property
    def winner(self) -> str:
        return f"{self.root}/best_model.json"

    @property
    def fold_scores(self) -> str:
        return f"{self.root}/fold_scores"

    @property
    def fold_summary(self) -> str:
        return f"{self.fold_scores}/summary"

    @property
    def significance(self) -> str:
        return f"{self.root}/significance"

    @property
    def trials(self) -> str:
        return f"{self.root}/trials"

    @property
    def best_settings(self) -> str:
        return f"{self.root}/best_settings.json"

    @property
    def bundle(self) -> str:
        return f"{self.root}/bundle"

    def model(self, name: str) -> str:
        return f"{self.root}/models/{name}/model"

    def metrics(self, name: str) -> str:
        return f"{self.root}/models/{name}/metrics.json"

    def loss_history(self, name: str) -> str:
        return f"{self.root}/models/{name}/loss_history"

    def predictions(self, name: str) -> str:
        return f"{self.root}/models/{name}/predictions"


@dataclass(frozen=True)
class Winner:
    """Metadata for the model selected for publishing. Its `metrics` are computed on held-out data."""

    model: str
    location: str
    sequence_length: int | None
    metrics: dict[str, float]
    params: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, workspace: Workspace) -> "Winner":
        return cls(**files.read_json(spark, workspace.winner))

    def save(self, spark: SparkSession, workspace: Workspace) -> None:
        files.write_json(spark, workspace.winner, asdict(self))
