"""Forecaster definitions and helpers for training, prediction and evaluation.

A forecaster is a single global squared-error regressor for all products. It is trained on *examples*: rows with the
target and an `inputs` array, which holds either the row's own features or a window of features from earlier rows.
"""

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, flatten, lit, posexplode

from shelfcast.forecasting.least_squares import (
    can_condense,
    condense,
    condense_expanding,
)
from shelfcast.operators.demand import PRODUCT_DAY_KEY
from shelfcast.operators.features import FEATURES, TARGET, feature_vector
from shelfcast.operators.metrics import error_measures
from shelfcast.operators.quality import FeatureQualityError
from shelfcast.operators.sequences import WINDOW_ROWS, sequence_windows
from shelfcast.operators.splits import SEED
from shelfcast.runtime import run_concurrently

RELOAD_TOLERANCE = 1e-5
# Each running iterative MLlib fit caches its own copy of the data: about 220 bytes per example for a random forest.
CACHED_EXAMPLES_PER_CORE = 2_000_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FitResult:
    """A fitted model, its training time in seconds and, with early stopping, its train and validation losses."""

    model: PipelineModel
    training_time: float
    losses: Sequence[tuple[float, float]] = ()

    @property
    def best_iteration(self) -> int:
        """The first iteration (1-based) with the lowest validation loss. `model` corresponds to this iteration."""
        val_losses = [loss for _, loss in self.losses]
        return val_losses.index(min(val_losses)) + 1


@dataclass(frozen=True)
class Forecaster:
    """An MLlib regressor with its hyperparameters, tuning search space and optional lookback window.

    The fitted model always takes the full feature vector and selects the configured `features` internally.
    """

    name: str
    estimator: Callable[..., Estimator]
    settings: Mapping[str, Any] = field(default_factory=dict)
    search_space: Mapping[str, Sequence[Any]] = field(default_factory=dict)
    window: int | None = None
    features: Sequence[str] = FEATURES

    def __post_init__(self) -> None:
        if not self.features or not set(self.features) <= set(FEATURES):
            raise ValueError(
                f"Cannot learn from {list(self.features)}; choose one or more of {list(FEATURES)}."
            )
        if self.window is not None and self.window < 1:
            raise ValueError(f"The window needs at least one row, not {self.window}.")

    def fit(
        self,
        examples: DataFrame,
        overrides: Mapping[str, Any] | None = None,
        validation: DataFrame | None = None,
    ) -> FitResult:
        """Fit a new model on all `examples`. `overrides` take precedence over the forecaster's `settings`.

        Given `validation` examples, a boosted model stops early at the first tree that increases validation loss
        and discards that tree. Other models ignore `validation`.
        """
        estimator = self._estimator(overrides)
        start_time = time.perf_counter()
        train_df = _labelled_vectors(
            condense(examples) if self._can_condense(overrides) else examples
        )
        if validation is None or not estimator.hasParam("validationIndicatorCol"):
            return FitResult(
                Pipeline(stages=self._stages(estimator)).fit(train_df),
                time.perf_counter() - start_time,
            )
        val_df = _labelled_vectors(validation)
        combined = train_df.withColumn("is_held_out", lit(False)).union(
            val_df.withColumn("is_held_out", lit(True))
        )
        model = Pipeline(
            stages=self._stages(estimator.setValidationIndicatorCol("is_held_out"))
        ).fit(combined)
        elapsed, (*selector_stages, gbt_model) = (
            time.perf_counter() - start_time,
            model.stages,
        )
        eval_dfs = (
            PipelineModel(selector_stages).transform(df) for df in (train_df, val_df)
        )
        return FitResult(
            model,
            elapsed,
            list(
                zip(
                    *(gbt_model.evaluateEachIteration(df, "squared") for df in eval_dfs)
                )
            ),
        )

    def fit_each(
        self,
        examples: DataFrame,
        trials: Sequence[Mapping[str, Any]],
        skip_failures: bool = False,
    ) -> list[FitResult | None]:
        """Fit one model per trial's hyperparameters, with concurrency limited by cache capacity.

        Linear trials share one pass over the examples, which counts towards each trial's training time. With
        `skip_failures`, a failed fit is logged and its result is None.
        """
        estimator, results = self._estimator(), {}
        grid = [
            {estimator.getParam(name): value for name, value in params.items()}
            for params in trials
        ]
        shared_start_time = time.perf_counter()
        if self._can_condense(*trials):
            # Examples that cannot be condensed cannot be fitted either, so let each trial fail individually.
            with suppress(FeatureQualityError):
                examples = condense(examples)
        shared_seconds = time.perf_counter() - shared_start_time
        models = Pipeline(stages=self._stages(estimator)).fitMultiple(
            _labelled_vectors(examples), grid
        )

        def fit_next() -> None:
            start_time = time.perf_counter()
            try:
                index, model = next(models)
            except Exception:
                if not skip_failures:
                    raise
                log.exception("A fit of %s failed", self.name)
            else:
                results[index] = FitResult(
                    model, shared_seconds + time.perf_counter() - start_time
                )

        run_concurrently(
            examples.sparkSession,
            *[fit_next] * len(grid),
            at_once=self._fits_at_once(examples),
        )
        for index in sorted(set(range(len(trials))) - results.keys()):
            log.error("The settings %s of %s are left out", trials[index], self.name)
        return [results.get(index) for index in range(len(trials))]

    def fit_expanding(
        self, examples: DataFrame, subsets: Sequence[Column]
    ) -> list[FitResult]:
        """Fit a new model on each of the expanding `subsets` of `examples`. Each must contain the previous one.

        Linear fits share one pass over the examples, which counts towards each fit's training time.
        """
        spark = examples.sparkSession
        start_time = time.perf_counter()
        if not self._can_condense(None):
            fit_tasks = (
                partial(self.fit, examples.filter(subset)) for subset in subsets
            )
            return run_concurrently(
                spark,
                *fit_tasks,
                at_once=self._fits_at_once(examples.filter(subsets[-1])),
            )

        def solve(condensed: DataFrame) -> FitResult:
            model = Pipeline(stages=self._stages(self._estimator())).fit(
                _labelled_vectors(condensed)
            )
            return FitResult(model, time.perf_counter() - start_time)

        return run_concurrently(
            spark,
            *(
                partial(solve, condensed)
                for condensed in condense_expanding(examples, subsets)
            ),
        )

    def _can_condense(self, *trials: Mapping[str, Any] | None) -> bool:
        num_inputs = len(FEATURES) * (self.window or 1)
        return all(
            can_condense(self.estimator, {**self.settings, **(trial or {})}, num_inputs)
            for trial in trials
        )

    def _fits_at_once(self, examples: DataFrame) -> int:
        """Return the concurrency limit. More fits would spill cached data to disk and deserialize it on every pass."""
        cache_capacity = (
            CACHED_EXAMPLES_PER_CORE
            * examples.sparkSession.sparkContext.defaultParallelism
        )
        return max(1, cache_capacity // max(1, examples.count() * (self.window or 1)))

    def _estimator(self, overrides: Mapping[str, Any] | None = None) -> Estimator:
        estimator = self.estimator(
            labelCol=TARGET, **{**self.settings, **(overrides or {})}
        )
        return estimator.setSeed(SEED) if estimator.hasParam("seed") else estimator

    def _stages(self, estimator: Estimator) -> list[Estimator | VectorSlicer]:
        if set(self.features) == set(FEATURES):
            return [estimator]
        indices = [
            index
            for index, name in enumerate(FEATURES * (self.window or 1))
            if name in self.features
        ]
        slicer = VectorSlicer(
            inputCol="features", outputCol="chosen_features", indices=indices
        )
        return [slicer, estimator.setFeaturesCol("chosen_features")]


# The normal equation solver needs only one pass over the data, regardless of regularization.
_LINEAR = (
    LinearRegression,
    {"solver": "normal", "regParam": 0.1},
    {"regParam": (0.01, 0.1, 0.5, 2.0, 10.0), "elasticNetParam": (0.0, 0.1, 0.5)},
)
_FOREST = (
    RandomForestRegressor,
    {
        "numTrees": 12,
        "maxDepth": 6,
        "minInstancesPerNode": 5,
        "featureSubsetStrategy": "0.5",
    },
    {"numTrees": (8, 12, 16), "maxDepth": (4, 6, 8), "minInstancesPerNode": (5, 20)},
)
_BOOSTED = (
    GBTRegressor,
    {
        "maxIter": 30,
        "maxDepth": 4,
        "stepSize": 0.2,
        "minInstancesPerNode": 20,
        "validationTol": 0.0,
    },
    {"maxDepth": (3, 4, 6), "stepSize": (0.05, 0.1, 0.2)},
)
FORECASTERS = {
    forecaster.name: forecaster
    for forecaster in (
        Forecaster("tabular_a", *_LINEAR),
        Forecaster("tabular_b", *_FOREST),
        Forecaster("tabular_boosted", *_BOOSTED),
        Forecaster("sequence", *_LINEAR, window=WINDOW_ROWS),
        Forecaster("sequence_forest", *_FOREST, window=WINDOW_ROWS),
        Forecaster("sequence_boosted", *_BOOSTED, window=WINDOW_ROWS),
    )
}
DEFAULT_MODELS = ("tabular_a", "tabular_b", "sequence")


def get_forecasters(names: Sequence[str]) -> list[Forecaster]:
    """Look up forecasters by case-insensitive name, failing fast on unknown names."""
    requested = list(dict.fromkeys(name.lower() for name in names))
    unknown = [name for name in requested if name not in FORECASTERS]
    if unknown or not requested:
        raise ValueError(
            f"Unknown models {unknown}; choose one or more of {list(FORECASTERS)}."
        )
    return [FORECASTERS[name] for name in requested]


def build_examples(features: DataFrame, window: int | None) -> DataFrame:
    """Build examples from a feature table. `window_start` is the earliest date in each example's inputs."""
    if window is None:
        examples = features.withColumns(
            {"inputs": feature_vector(), "window_start": col("sale_date")}
        )
    else:
        examples = sequence_windows(features, window).withColumn(
            "inputs", flatten("history")
        )
    return examples.select(*PRODUCT_DAY_KEY, "split", "window_start", TARGET, "inputs")


def with_feature_vector(examples: DataFrame) -> DataFrame:
    """Add an MLlib vector column `features` built from `inputs`, unless it already exists."""
    if "features" in examples.columns:
        return examples
    return examples.withColumn("features", array_to_vector(col("inputs")))


@contextmanager
def shared_vectors(examples: DataFrame) -> Iterator[DataFrame]:
    """Yield the examples with `inputs` replaced by vectors, cached for reuse in training and scoring.

    Vectors are built and decoded once. Caching preserves lineage, so partitions lost with an executor are recomputed.
    """
    vectors = with_feature_vector(examples).drop("inputs").persist()
    try:
        vectors.count()
        yield vectors
    finally:
        vectors.unpersist()


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a `prediction` column from each row's `inputs` or feature vector. Predictions are not clipped at zero."""
    return model.transform(with_feature_vector(df)).select(*df.columns, "prediction")


def predict_all(
    models: Sequence[PipelineModel], df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Add one prediction column per model and return the DataFrame along with the new column names."""
    pred_cols = [f"prediction_{index}" for index in range(len(models))]
    df = with_feature_vector(df)
    for name, model in zip(pred_cols, models):
        df = predict(model, df).withColumnRenamed("prediction", name)
    return df, pred_cols


def score(model: PipelineModel, examples: DataFrame) -> dict[str, Any]:
    """Evaluate a model on all `examples` and return `scored_rows` and the error metrics."""
    return (
        error_measures(predict(model, examples))
        .withColumnRenamed("n", "scored_rows")
        .first()
        .asDict()
    )


def score_all(
    models: Sequence[PipelineModel], examples: DataFrame
) -> list[dict[str, Any]]:
    """Compute `score` for each model in a single pass over `examples`."""
    if not models:
        return []
    examples, pred_cols = predict_all(models, examples)
    stacked = examples.select(
        TARGET, posexplode(array(*pred_cols)).alias("number", "prediction")
    )
    metrics_df = error_measures(stacked, by=["number"]).withColumnRenamed(
        "n", "scored_rows"
    )
    metrics_by_model = {
        metrics.pop("number"): metrics
        for metrics in (row.asDict() for row in metrics_df.collect())
    }
    return [
        metrics_by_model.get(index, {"scored_rows": 0}) for index in range(len(models))
    ]


def save_model(
    model: PipelineModel, path: str, sample_df: DataFrame | None = None
) -> None:
    """Save a model. If `sample_df` is given, reload the model and verify that its predictions match."""
    model.write().overwrite().save(path)
    if sample_df is not None:
        verify_saved_model(model, path, sample_df)


def verify_saved_model(model: PipelineModel, path: str, sample_df: DataFrame) -> None:
    """Raise if the model saved at `path` and `model` differ on `sample_df` by more than `RELOAD_TOLERANCE`."""
    scored = predict(
        PipelineModel.load(path),
        predict(model, sample_df).withColumnRenamed("prediction", "original"),
    )
    max_diff = scored.agg(F.max(F.abs(col("prediction") - col("original")))).first()[0]
    if max_diff is not None and not max_diff <= RELOAD_TOLERANCE:
        raise RuntimeError(
            f"The model saved at {path} predicts up to {max_diff} away from the original."
        )


def _labelled_vectors(examples: DataFrame) -> DataFrame:
    return with_feature_vector(examples).select(TARGET, "features")
