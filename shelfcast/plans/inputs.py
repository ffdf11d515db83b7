"""Shared job inputs derived from the invoice lines in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.forecasting import training
from shelfcast.forecasting.bundle import Bundle, publish, quantity_baseline
from shelfcast.forecasting.models import get_forecasters
from shelfcast.forecasting.workspace import Workspace
from shelfcast.operators import cleaning, demand, quality
from shelfcast.operators.features import (
    FEATURES,
    TARGET,
    FeatureSet,
    build_features,
    feature_value_sources,
)
from shelfcast.operators.outliers import Fences, iqr_profile
from shelfcast.operators.splits import SPLIT_ENDS
from shelfcast.runtime import run_concurrently, materialize, new_scratch_path
from shelfcast.sources import files
from shelfcast.sources.feature_files import export_splits, load_features, save_features
from shelfcast.sources.results import write_csv
from shelfcast.sources.schemas import INVOICE_LINES
from shelfcast.sources.tables import read_table

# A line is an outlier if any of these columns is outside its IQR fences.
AMOUNT_COLUMNS = ("quantity", "unit_price", "revenue")
_DEMAND_COLUMNS = ("stock_code", "invoice_ts", "quantity", "unit_price", "country")


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_lines(read_table(spark, data_dir, INVOICE_LINES))


def read_classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.classify_lines(read_table(spark, data_dir, INVOICE_LINES))


def read_line_amounts(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, Fences]:
    """Return `AMOUNT_COLUMNS` and `columns` from the clean lines, along with the IQR fences for the amounts.

    Fitting and applying the fences take one pass each, so the required columns are materialized to avoid cleaning twice.
    """
    clean_lines = materialize(
        read_clean_lines(spark, data_dir).select("quantity", "unit_price", *columns)
    )
    lines = demand.with_revenue(clean_lines)
    return lines, Fences.fit(lines, AMOUNT_COLUMNS)


def read_inliers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return `AMOUNT_COLUMNS` and `columns` from the clean lines, excluding outliers."""
    lines, fences = read_line_amounts(spark, data_dir, *columns)
    return lines.filter(~fences.is_outlier())


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals with unscaled lag and rolling features, excluding warm-up rows and the country column."""
    return demand.with_full_history(
        demand.daily_totals(read_clean_lines(spark, data_dir))
    )


def read_feature_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product-day keys that have features. Deduplication is skipped because it cannot change the keys."""
    sales = cleaning.filter_valid_sales(read_table(spark, data_dir, INVOICE_LINES))
    return demand.with_full_history(demand.daily_totals(sales)).select(
        *demand.PRODUCT_DAY_KEY
    )


def read_unvalidated_features(spark: SparkSession, data_dir: str) -> FeatureSet:
    """Build the feature set without saving it or running data quality checks."""
    return _build_features_from_lines(read_clean_lines(spark, data_dir))


def materialize_audited_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Materialize the demand input columns of the clean lines, and return them with the cleaning audit."""
    audited_lines = cleaning.AuditedLines(read_classified_lines(spark, data_dir))
    return (
        materialize(
            cleaning.select_clean_lines(audited_lines.rows).select(*_DEMAND_COLUMNS)
        ),
        audited_lines.audit(),
    )


def save_validated_features(
    clean_lines: DataFrame,
    audit: DataFrame,
    out_dir: str,
    fit_on_train: bool = False,
    split_ends: tuple[float, float] = SPLIT_ENDS,
) -> DataFrame:
    """Build features from `materialize_audited_lines` output, and save them with reports if quality checks pass."""
    history = materialize(demand.with_full_history(demand.daily_demand(clean_lines)))
    features = build_features(history, fit_on_train, split_ends)
    quality.require_quality(
        features.rows,
        (TARGET, *FEATURES),
        feature_value_sources(history, features.state),
    )

    def save_and_export() -> DataFrame:
        saved_features = save_features(features, out_dir)
        export_splits(saved_features, f"{out_dir}/csv")
        return saved_features

    feature_rows, *_ = run_concurrently(
        clean_lines.sparkSession,
        save_and_export,
        lambda: write_csv(audit, f"{out_dir}/cleaning_audit"),
        lambda: write_csv(
            iqr_profile(history, ["unit_price"]), f"{out_dir}/price_outliers"
        ),
    )
    return feature_rows


def save_line_baseline(
    spark: SparkSession, data_dir: str, workspace: Workspace
) -> None:
    """Save the `quantity_baseline` of the inlier lines, which a published bundle compares its forecasts against."""
    save_baseline_from_lines(
        materialize(read_clean_lines(spark, data_dir).select("quantity", "unit_price")),
        workspace,
    )


def save_baseline_from_lines(clean_lines: DataFrame, workspace: Workspace) -> None:
    """Save the same baseline as `save_line_baseline`, using clean lines that are already materialized."""
    lines = demand.with_revenue(clean_lines)
    inliers = lines.filter(~Fences.fit(lines, AMOUNT_COLUMNS).is_outlier())
    files.write_json(
        clean_lines.sparkSession, workspace.line_baseline, quantity_baseline(inliers)
    )


def open_workspace(
    spark: SparkSession, data_dir: str, out_dir: str | None, features_dir: str | None
) -> tuple[Workspace, FeatureSet]:
    """Return the workspace in `out_dir` and the saved features, building them there if `features_dir` is None."""
    workspace = Workspace(out_dir or new_scratch_path(spark, "forecasting"))
    if features_dir is None:
        save_features(read_unvalidated_features(spark, data_dir), workspace.features)
    return workspace, load_features(spark, features_dir or workspace.features)


def train_and_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    model: str = "tabular_a",
    features_dir: str | None = None,
    daily_baseline: bool = False,
) -> Bundle:
    """Train one model, publish it to the workspace and load the published bundle."""
    (forecaster,) = get_forecasters([model])
    workspace = Workspace(out_dir or new_scratch_path(spark, "forecasting"))
    needs_lines = features_dir is None or not daily_baseline
    lines = (
        materialize(read_clean_lines(spark, data_dir).select(*_DEMAND_COLUMNS))
        if needs_lines
        else None
    )

    def train() -> FeatureSet:
        if features_dir is None:
            save_features(_build_features_from_lines(lines), workspace.features)
        saved_features = load_features(spark, features_dir or workspace.features)
        training.train(forecaster, saved_features.rows, workspace)
        training.select_model(spark, [forecaster.name], workspace)
        return saved_features

    features = (
        train()
        if daily_baseline
        else run_concurrently(
            spark, train, lambda: save_baseline_from_lines(lines, workspace)
        )[0]
    )
    publish(workspace, features, daily_baseline)
    return Bundle.load(spark, workspace.bundle)


def _build_features_from_lines(clean_lines: DataFrame) -> FeatureSet:
    return build_features(
        materialize(demand.with_full_history(demand.daily_demand(clean_lines)))
    )
