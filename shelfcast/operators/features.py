"""Build the encoded and scaled feature table used to train all forecasting models."""

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)

from shelfcast.functions.calendar import (
    CALENDAR_FEATURES,
    calendar_features,
    month_name,
)
from shelfcast.operators.demand import HISTORY_FEATURES, PRODUCT_DAY_KEY
from shelfcast.operators.encoding import (
    ScalingParams,
    codes,
    encode,
    fit_dictionaries,
    fit_scaling,
    standardize,
)
from shelfcast.operators.splits import SPLIT_ENDS, TRAIN, split_label
from shelfcast.runtime import run_concurrently, materialize

TARGET = "quantity"
# Input columns for all models, in feature vector order.
FEATURES = (
    "stock_code_id",
    "unit_price",
    "country_id",
    "line_count",
    *HISTORY_FEATURES,
    *CALENDAR_FEATURES,
    "month_name_id",
)
SCALED_FEATURES = ("unit_price", "line_count", *HISTORY_FEATURES)
JOINED_LABELS = ("stock_code", "country")
FEATURE_COLUMNS = (*PRODUCT_DAY_KEY, "split", TARGET, *FEATURES)


@dataclass(frozen=True)
class FeatureState:
    """Fitted encoding dictionaries and scaling parameters. Scoring must use the same state as training."""

    dictionaries: DataFrame
    scaling: dict[str, ScalingParams]

    def require_same(self, other: "FeatureState") -> None:
        """Raise ValueError if `other` scales or encodes features differently from this state."""
        param_pairs = (
            zip(astuple(params), astuple(other.scaling[name]))
            for name, params in self.scaling.items()
        )
        scaling_matches = all(
            math.isclose(expected, actual)
            for pairs in param_pairs
            for expected, actual in pairs
        )
        if not (
            scaling_matches and other.dictionaries.subtract(self.dictionaries).isEmpty()
        ):
            raise ValueError(
                "The features were scaled or encoded differently from those that the model was fitted on."
            )


@dataclass(frozen=True)
class FeatureSet:
    """A DataFrame of `FEATURE_COLUMNS` and the fitted state used to build it."""

    rows: DataFrame
    state: FeatureState


def build_features(
    history: DataFrame,
    fit_on_train: bool = False,
    split_ends: tuple[float, float] = SPLIT_ENDS,
) -> FeatureSet:
    """Encode, scale and split demand history. Materialize `history` first, as it is scanned several times.

    Dictionaries and scaling are fitted on all rows, or only on the training split if `fit_on_train` is set.
    """
    if fit_on_train:
        split = split_label(history, split_ends)
        state = fit_state(history.filter(split == TRAIN))
    else:
        split, state = run_concurrently(
            history.sparkSession,
            lambda: split_label(history, split_ends),
            lambda: fit_state(history),
        )
    features = standardize(history.withColumn("split", split), state.scaling)
    for feature in JOINED_LABELS:
        features = encode(features, state.dictionaries, feature, PRODUCT_DAY_KEY)
    features = with_calendar(features, col("sale_date"), state)
    return FeatureSet(features.select(*FEATURE_COLUMNS), state)


def feature_value_sources(history: DataFrame, state: FeatureState) -> list[DataFrame]:
    """Return DataFrames that together contain all feature values for `history`, avoiding dictionary joins."""
    partial_features = with_calendar(
        standardize(history, state.scaling), col("sale_date"), state
    )
    return [
        *(codes(state.dictionaries, feature) for feature in JOINED_LABELS),
        partial_features,
    ]


def fit_state(history: DataFrame) -> FeatureState:
    """Fit the scaling parameters and the product, country and month name dictionaries. Null counts as a label."""
    labels = {
        "stock_code": col("stock_code"),
        "country": col("country"),
        "month_name": month_name(col("sale_date")),
    }
    dictionaries, scaling = run_concurrently(
        history.sparkSession,
        lambda: materialize(fit_dictionaries(history, labels, keep_null=True)),
        lambda: fit_scaling(history, SCALED_FEATURES),
    )
    return FeatureState(dictionaries, scaling)


def with_calendar(df: DataFrame, date: Column, state: FeatureState) -> DataFrame:
    """Derive the calendar features and `month_name_id` from `date`. Months unseen during fitting get id 0."""
    month_dictionary = state.dictionaries.filter(
        col("feature") == "month_name"
    )  # At most 12 rows.
    month_ids = month_dictionary.agg(
        map_from_entries(collect_list(struct("label", "code")))
    ).scalar()
    month_name_id = zeroifnull(try_element_at(month_ids, month_name(date)))
    return df.withColumns({**calendar_features(date), "month_name_id": month_name_id})


def feature_vector() -> Column:
    """Assemble the `FEATURES` columns into an array of doubles."""
    return array(*(col(name).cast("double") for name in FEATURES))
