"""Jobs that clean invoice lines and turn them into demand series, features, splits and windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, zeroifnull

from shelfcast.functions.calendar import month_name
from shelfcast.operators import cleaning, demand, encoding, quality, sequences, splits
from shelfcast.operators.demand import HISTORY_FEATURES, PRODUCT_DAY_KEY
from shelfcast.operators.features import TARGET, FeatureState
from shelfcast.operators.metrics import error_measures
from shelfcast.operators.splits import TRAIN, in_split
from shelfcast.plans.inputs import (
    read_clean_lines,
    read_feature_keys,
    read_unvalidated_features,
    read_classified_lines,
    read_history,
    save_validated_features,
    materialize_audited_lines,
)
from shelfcast.runtime import materialize, new_scratch_path
from shelfcast.sources import files
from shelfcast.sources.feature_files import load_state, save_state
from shelfcast.sources.invoice_files import inspect_invoice_files, read_invoice_files
from shelfcast.sources.results import write_csv, write_table
from shelfcast.sources.schemas import INVOICE_LINES, STORE_PRODUCTS
from shelfcast.sources.tables import read_table


def ingest_invoice_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load a directory of exported invoice CSV files into a typed table; `out_dir` can then serve as a `data_dir`."""
    out_dir = out_dir or new_scratch_path(spark, "invoices")
    return write_table(read_invoice_files(spark, data_dir), INVOICE_LINES.path(out_dir))


def check_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each invoice CSV file can be loaded, reporting missing columns and total and malformed lines."""
    return inspect_invoice_files(spark, data_dir)


def clean_invoice_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove duplicate, incomplete, cancelled and non-positive invoice lines, saving both clean and rejected lines.

    Each distinct line is written once, partitioned by its cleaning outcome. Clean lines go to `lines/fate=clean`.
    """
    out_dir = out_dir or new_scratch_path(spark, "cleaning")
    audited_lines = cleaning.AuditedLines(read_classified_lines(spark, data_dir))
    lines = audited_lines.rows.select("*", "grade.copies", "grade.fate").drop("grade")
    saved_df = write_table(lines, f"{out_dir}/lines", partition_by="fate")
    write_csv(audited_lines.audit(), f"{out_dir}/cleaning_audit")
    return saved_df.filter(col("fate") == "clean").drop("copies", "fate")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoice lines removed by each cleaning rule and the missing values in each column."""
    return cleaning.audit(read_classified_lines(spark, data_dir))


def product_day_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean invoice lines by product and sale date."""
    return demand.daily_demand(read_clean_lines(spark, data_dir))


def demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lag and rolling demand features, in units, for each product-day after the warm-up period."""
    return read_history(spark, data_dir).select(
        *PRODUCT_DAY_KEY, TARGET, *HISTORY_FEATURES
    )


def prepare_demand_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fit_on_train: bool = False,
    train_share: float = splits.TRAIN_SHARE,
    validation_share: float = splits.VALIDATION_SHARE,
) -> DataFrame:
    """Build the encoded, scaled and chronologically split feature table for model training from raw invoice lines.

    Nothing is written unless the features pass the data quality checks. The output in `out_dir` includes the splits
    as Parquet and CSV, the label dictionaries and scaling parameters, and reports on cleaning and price outliers.
    Outliers are not removed.
    """
    out_dir = out_dir or new_scratch_path(spark, "features")
    split_ends = splits.split_ends(train_share, validation_share)
    return save_validated_features(
        *materialize_audited_lines(spark, data_dir), out_dir, fit_on_train, split_ends
    )


def label_dictionaries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save label encodings for the products, countries, customers and month names in the clean lines."""
    out_dir = out_dir or new_scratch_path(spark, "dictionaries")
    categorical_cols = {
        name: col(name) for name in ("stock_code", "country", "customer_id")
    }
    categorical_cols["month_name"] = month_name(demand.sale_date())
    sales = cleaning.filter_valid_sales(read_table(spark, data_dir, INVOICE_LINES))
    return write_table(
        encoding.fit_dictionaries(sales, categorical_cols),
        f"{out_dir}/line_dictionaries",
    )


def encode_with_train_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the product dictionary and scaling parameters on the train split, save them, and apply them to all rows.

    This mirrors inference: a product absent from the training data is flagged as `unseen` and falls back to ID 0.
    """
    state_dir = f"{out_dir or new_scratch_path(spark, 'encoding')}/train_state"
    numeric_cols = ("unit_price", "line_count")
    rows = splits.with_split(
        read_history(spark, data_dir).select(*PRODUCT_DAY_KEY, *numeric_cols)
    )
    train_df = rows.filter(in_split(TRAIN))
    dictionary = encoding.fit_dictionaries(train_df, {"stock_code": col("stock_code")})
    save_state(
        FeatureState(dictionary, encoding.fit_scaling(train_df, numeric_cols)),
        state_dir,
    )

    state = load_state(spark, state_dir)
    encoded_df = encoding.encode(
        rows, state.dictionaries, "stock_code", PRODUCT_DAY_KEY, unseen=None
    ).withColumns(
        {
            "unseen": isnull("stock_code_id"),
            "stock_code_id": zeroifnull("stock_code_id"),
        }
    )
    decoded_df = encoding.decode(
        encoded_df, state.dictionaries, "stock_code", PRODUCT_DAY_KEY, "decoded_code"
    )
    return encoding.standardize(
        decoded_df.filter(col("decoded_code").isNotNull()), state.scaling
    ).select(
        *PRODUCT_DAY_KEY,
        in_split(TRAIN).alias("is_train"),
        "stock_code_id",
        "unseen",
        "decoded_code",
        *(col(name).alias(f"{name}_z") for name in numeric_cols),
    )


def verify_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, infinities and constant columns in the demand features, before and after dropping warm-up rows."""
    cols_to_check = (TARGET, "unit_price", "line_count", *HISTORY_FEATURES)
    rows = demand.with_history(demand.daily_totals(read_clean_lines(spark, data_dir)))
    quality.require_feature_schema(rows, cols_to_check)
    return quality.check_values(
        rows, cols_to_check, {"before": lit(True), "after": demand.is_warmed_up()}
    )


def sequence_windows(
    spark: SparkSession, data_dir: str, length: int = sequences.WINDOW_ROWS
) -> DataFrame:
    """Pair each day's demand with the feature vectors of the product's previous days in the same split."""
    windows = sequences.sequence_windows(
        read_unvalidated_features(spark, data_dir).rows, length
    )
    return windows.select(
        *PRODUCT_DAY_KEY, "split", "history", col(TARGET).cast("double").alias("label")
    )


def sample_sequence_windows(
    spark: SparkSession, data_dir: str, size: int = 1024
) -> DataFrame:
    """Draw a reproducible sample of exactly `size` windows from each split, for a quick trial run."""
    rows = splits.with_split(
        read_history(spark, data_dir).select(*PRODUCT_DAY_KEY, TARGET)
    )
    return sequences.sample_per_split(
        materialize(sequences.window_targets(rows)), size
    ).select(*PRODUCT_DAY_KEY, "split", col(TARGET).alias("label"), "split_windows")


def expanding_folds(
    spark: SparkSession, data_dir: str, folds: int = splits.FOLDS
) -> DataFrame:
    """Assign the training rows to expanding-window folds, each validating on the rows after its training window."""
    rows = splits.with_split(read_feature_keys(spark, data_dir))
    return splits.expanding_folds(rows.filter(in_split(TRAIN)).drop("split"), folds)


def shuffled_folds(
    spark: SparkSession, data_dir: str, folds: int = splits.FOLDS
) -> DataFrame:
    """Randomly assign the training rows to evenly sized folds, using a fixed seed."""
    rows = splits.with_split(
        read_history(spark, data_dir).select(*PRODUCT_DAY_KEY, TARGET)
    )
    return splits.shuffled_folds(rows.filter(in_split(TRAIN)).drop("split"), folds)


def history_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the latest feature rows for each forecastable product, along with a sorted product list and count."""
    out_dir = out_dir or new_scratch_path(spark, "history")
    snapshot = write_table(
        sequences.history_snapshot(read_unvalidated_features(spark, data_dir).rows),
        f"{out_dir}/history",
    )
    write_csv(
        snapshot.select("stock_code").orderBy("stock_code"),
        f"{out_dir}/forecastable_products",
    )
    files.write_json(
        spark, f"{out_dir}/forecastable_products.json", {"count": snapshot.count()}
    )
    return snapshot


def forecastable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products that can be forecast and whether each has enough history for a full sequence window."""
    products = read_feature_keys(spark, data_dir).groupBy("stock_code")
    return products.agg(
        F.max("sale_date").alias("last_date"),
        count("*").alias("feature_rows"),
        (count("*") >= sequences.WINDOW_ROWS).alias("has_full_window"),
    )


def catalog_demand_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each store product can be forecast, along with its stock cover in sale days."""
    daily_totals = demand.daily_totals(read_clean_lines(spark, data_dir))
    return demand.stock_cover(read_table(spark, data_dir, STORE_PRODUCTS), daily_totals)


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-product error metrics for the six naive baselines that a trained model should outperform."""
    return error_measures(
        demand.naive_forecasts(read_history(spark, data_dir)),
        by=["model", "stock_code"],
    )
