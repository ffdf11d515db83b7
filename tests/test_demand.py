"""Tests for cleaning, demand history, encoding, splits and sequence windows: expected values and job outputs."""

import math
from collections import ChainMap, Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import avg, col, lit, stddev_pop

from shelfcast.operators import cleaning, demand, encoding, quality, sequences, splits
from shelfcast.operators.features import (
    FEATURE_COLUMNS,
    FEATURES,
    TARGET,
    build_features,
    feature_value_sources,
)
from shelfcast.plans import demand as jobs
from shelfcast.plans import demand_sql
from shelfcast.plans.inputs import read_clean_lines
from shelfcast.runtime import materialize, records_to_dataframe
from shelfcast.sources.feature_files import load_features
from shelfcast.sources.schemas import INVOICE_LINES
from shelfcast.sources.tables import MissingColumnsError, read_table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_csv,
    read_json,
    read_records,
    collect_records,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

DEFAULT_LINE = {
    "invoice_no": "1",
    "stock_code": "a",
    "description": "Cup",
    "quantity": 1,
    "invoice_ts": datetime(2024, 1, 1, 9),
    "unit_price": 2.0,
    "customer_id": 1,
}


def make_invoice_lines(spark, *overrides):
    return records_to_dataframe(
        spark, [DEFAULT_LINE | override for override in overrides], INVOICE_LINES.ddl
    )


def make_daily_demand(spark, num_rows, per_day=1):
    rows = [
        (
            f"p{index % per_day}",
            date(2024, 1, 1) + timedelta(2 * (index // per_day)),
            index + 1,
        )
        for index in range(num_rows)
    ]
    return make_dataframe(
        spark, "stock_code string, sale_date date, quantity bigint", rows
    )


def test_only_uppercase_c_prefix_marks_cancellation(spark):
    raw_df = make_invoice_lines(
        spark,
        {"invoice_no": "C1"},
        {"invoice_no": "c1"},
        {"invoice_no": None},
        {"invoice_no": None},
    )
    assert collect_sorted_tuples(cleaning.clean_lines(raw_df), "invoice_no") == [
        (None,),
        ("c1",),
    ]


def test_daily_price_is_unweighted_and_country_ties_break_alphabetically(spark):
    raw_df = make_invoice_lines(
        spark,
        {"country": "Spain"},
        {"quantity": 9, "unit_price": 4.0, "country": "France"},
    )
    assert collect_sorted_tuples(demand.daily_demand(raw_df)) == [
        ("a", date(2024, 1, 1), 10, 3.0, "France", 2)
    ]


def test_history_counts_sale_days_and_excludes_current_day(spark):
    history_df = demand.with_history(make_daily_demand(spark, 31)).filter(
        demand.is_warmed_up()
    )
    assert collect_sorted_tuples(history_df, *demand.HISTORY_FEATURES) == [
        (30, 24, 17, 1, 27, pytest.approx(2.160247), 15.5)
    ]


@pytest.mark.parametrize(
    ("count", "sizes"), [(90, (62, 14, 14)), (2, (1, 0, 1)), (1, (0, 0, 1))]
)
def test_splits_are_assigned_by_row_position_even_within_a_day(session, count, sizes):
    df = make_daily_demand(session, count, per_day=7)
    labels = collect_sorted_tuples(df.select("quantity", splits.split_label(df)))
    assert [label for _, label in labels] == [
        split for split, size in zip(splits.SPLITS, sizes) for _ in range(size)
    ]


def test_expanding_fold_boundaries(spark):
    validation_df = splits.expanding_folds(make_daily_demand(spark, 20)).filter(
        "role = 'validation' AND fold IN (1, 5)"
    )
    assert collect_sorted_tuples(validation_df, "fold", "row_no") == [
        (1, 5),
        (1, 6),
        (1, 7),
        (5, 17),
        (5, 18),
        (5, 19),
    ]
    assert splits.expanding_folds(make_daily_demand(spark, 5)).isEmpty()


@pytest.mark.parametrize(("count", "windows"), [(10, 0), (12, 2)])
def test_window_requires_ten_preceding_rows(spark, count, windows):
    assert (
        sequences.window_targets(
            make_daily_demand(spark, count).withColumn("split", lit("train"))
        ).count()
        == windows
    )


def test_label_encoding_is_lexicographic_with_fallback_for_unseen_labels(session):
    train_df = make_dataframe(session, "code string", [("9",), ("10",), ("a",), ("9",)])
    dictionary_df = encoding.fit_dictionaries(train_df, {"item": col("code")})
    df = make_dataframe(session, "item string", [("10",), ("9",), ("a",), ("z",)])
    assert collect_sorted_tuples(
        encoding.encode(df, dictionary_df, "item", ["item"])
    ) == [("10", 0), ("9", 1), ("a", 2), ("z", 0)]
    assert collect_sorted_tuples(
        encoding.encode(df, dictionary_df, "item", ["item"], unseen=-1)
    )[-1] == ("z", -1)


def test_scaling_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = make_dataframe(
        spark, "varying int, constant double", [(1, 0.1), (2, 0.1), (3, 0.1)]
    )
    scaled = collect_sorted_tuples(
        encoding.standardize(df, encoding.fit_scaling(df, df.columns))
    )
    assert scaled == [
        (pytest.approx(-1.224745), 0),
        (0, 0),
        (pytest.approx(1.224745), 0),
    ]


def test_fit_on_train_prevents_leakage_from_later_days(spark, awkward_data, tmp_path):
    jobs.prepare_demand_features(spark, awkward_data, str(tmp_path), fit_on_train=True)
    features = load_features(spark, str(tmp_path))
    moments = (
        features.rows.filter("split = 'train'")
        .agg(avg("lag_1"), stddev_pop("lag_1"))
        .first()
    )
    assert tuple(moments) == pytest.approx((0, 1), abs=1e-9)
    assert features.state.dictionaries.filter("label = 'late'").isEmpty()
    assert set(
        collect_sorted_tuples(
            features.rows.filter("stock_code = 'late'"), "stock_code_id"
        )
    ) == {(0,)}


def test_quality_check_reports_every_invalid_feature(spark):
    df = make_dataframe(
        spark,
        "good int, gap double, wild double, flat int",
        [(1, math.nan, -math.inf, 7), (2, 1.0, 1.0, 7), (3, 2.0, 2.0, 7)],
    )
    quality.require_quality(df, ["good"])
    with pytest.raises(
        quality.FeatureQualityError,
        match="^gap: 1 null.*wild: 0 null, 1 infinite.*flat.*constant: True$",
    ):
        quality.require_quality(df, df.columns)


def test_quality_check_computes_only_columns_missing_from_value_sources(spark):
    df = spark.range(3).selectExpr(
        "int(raise_error('computed')) AS costly", "7 AS flat"
    )
    with pytest.raises(quality.FeatureQualityError, match="^flat[^;]*$"):
        quality.require_quality(df, df.columns, [spark.range(3).toDF("costly")])


@pytest.mark.parametrize("fit_on_train", [False, True])
def test_value_sources_match_distinct_feature_values(spark, awkward_data, fit_on_train):
    history_df = materialize(
        demand.with_full_history(
            demand.daily_demand(read_clean_lines(spark, awkward_data))
        )
    )
    features = build_features(history_df, fit_on_train)
    feature_values = features.rows.toArrow().to_pydict()
    source_values = ChainMap(
        *(
            df.toArrow().to_pydict()
            for df in feature_value_sources(history_df, features.state)
        )
    )
    for name in (TARGET, *FEATURES):
        assert set(source_values[name]) == set(feature_values[name]), name


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["a", "b", "b"], "b is repeated"),
        (["a", "string(b) AS b"], "b is not numeric"),
        (["b", "a"], "column order"),
    ],
)
def test_invalid_feature_schema_is_rejected(spark, columns, complaint):
    with pytest.raises(quality.FeatureQualityError, match=complaint):
        quality.require_feature_schema(
            make_dataframe(spark, "a int, b int", []).selectExpr(*columns), ["a", "b"]
        )


def test_prepare_features_writes_all_outputs_and_overwrites_on_rerun(
    spark, small_data, awkward_data, tmp_path
):
    jobs.prepare_demand_features(spark, small_data, str(tmp_path))
    features_df = jobs.prepare_demand_features(spark, awkward_data, str(tmp_path))
    saved = load_features(spark, str(tmp_path))
    assert collect_sorted_tuples(saved.rows) == collect_sorted_tuples(features_df)
    assert saved.state.scaling["line_count"].mean > 1
    assert collect_sorted_tuples(
        saved.state.dictionaries.filter("feature = 'country' AND code < 2"), "label"
    ) == [(None,), ("",)]
    for split, size in features_df.groupBy("split").count().collect():
        exported = read_csv(tmp_path / "csv" / split)
        assert (len(exported), tuple(exported[0])) == (size, FEATURE_COLUMNS)
    assert len(read_csv(tmp_path / "cleaning_audit")) == 13
    assert int(read_csv(tmp_path / "price_outliers")[0]["outliers"]) > 0


def test_nothing_is_written_if_quality_check_fails(
    spark, awkward_data, empty_data, tmp_path
):
    single_country_lines = [
        line | {"country": "Norland"}
        for line in read_records(awkward_data, "invoice_lines")
    ]
    for data_dir in (
        write_tables(tmp_path / "data", invoice_lines=single_country_lines),
        empty_data,
    ):
        with pytest.raises(quality.FeatureQualityError, match="country_id"):
            jobs.prepare_demand_features(spark, data_dir, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_history_snapshot_writes_sorted_product_list(spark, awkward_data, tmp_path):
    stock_codes = sorted(
        row.stock_code
        for row in jobs.history_snapshot(spark, awkward_data, str(tmp_path)).collect()
    )
    assert [
        row["stock_code"] for row in read_csv(tmp_path / "forecastable_products")
    ] == stock_codes
    assert read_json(tmp_path / "forecastable_products.json") == {
        "count": len(stock_codes)
    }
    with pytest.raises(MissingColumnsError, match="lag_1"):
        sequences.history_snapshot(make_daily_demand(spark, 1))


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_window_samples_have_exact_size_and_are_balanced_over_time(
    spark, data, request
):
    data_dir = request.getfixturevalue(data)
    windows = run_sql(
        f"SELECT * EXCLUDE history FROM ({demand_sql.SEQUENCE_WINDOWS}) ORDER BY sale_date",
        data_dir,
    )
    sample = collect_records(jobs.sample_sequence_windows(spark, data_dir))
    for split in splits.SPLITS:
        population = [
            (row["stock_code"], row["sale_date"], row["label"])
            for row in windows
            if row["split"] == split
        ]
        rows = [row for row in sample if row["split"] == split]
        sampled = {(row["stock_code"], row["sale_date"], row["label"]) for row in rows}
        assert len(rows) == len(sampled) == min(1024, len(population))
        assert sampled <= set(population)
        assert all(row["split_windows"] == len(population) for row in rows)
        assert (
            len(sampled) < 1024
            or 0.4
            <= len(sampled & set(population[: len(population) // 2])) / 1024
            <= 0.6
        )


def test_shuffled_folds_are_balanced_randomized_and_independent_of_query_plan(
    spark, spread, small_data
):
    train_rows = run_sql(
        f"{demand_sql.HISTORY_CTE} SELECT sale_date, stock_code, quantity FROM history WHERE split = 'train'",
        small_data,
    )
    columns = ("sale_date", "stock_code", "quantity", "fold")
    assignments = collect_sorted_tuples(
        jobs.shuffled_folds(spark, small_data), *columns
    )
    assert assignments == collect_sorted_tuples(
        jobs.shuffled_folds(spread, small_data), *columns
    )
    assert [row[:3] for row in assignments] == sorted(
        tuple(row.values()) for row in train_rows
    )
    sizes = Counter(row[3] for row in assignments)
    first_half_sizes = Counter(row[3] for row in assignments[: len(assignments) // 2])
    assert sizes == {
        fold: len(train_rows) // 5 + (fold <= len(train_rows) % 5)
        for fold in range(1, 6)
    }
    assert all(0.35 <= first_half_sizes[fold] / sizes[fold] <= 0.65 for fold in sizes)


def test_constant_price_stays_constant_regardless_of_daily_line_count(
    spark, awkward_data, tmp_path
):
    lines = [
        line | {"unit_price": 0.1}
        for line in read_records(awkward_data, "invoice_lines")
    ]
    lines = [
        line | {"invoice_no": str(copy_index)}
        for i, line in enumerate(lines)
        for copy_index in range(i % 4 + 1)
    ]
    data_dir = write_tables(tmp_path, invoice_lines=lines)
    with pytest.raises(quality.FeatureQualityError, match="unit_price"):
        jobs.prepare_demand_features(spark, data_dir)
    constant_df = jobs.verify_features(spark, data_dir).filter("is_constant")
    assert [row[:2] for row in collect_sorted_tuples(constant_df)] == [
        ("after", "unit_price"),
        ("before", "unit_price"),
    ]
    assert set(
        collect_sorted_tuples(
            jobs.encode_with_train_state(spark, data_dir), "unit_price_z"
        )
    ) == {(0.0,)}


def test_split_ratios_are_configurable(spark, small_data):
    features_df = jobs.prepare_demand_features(
        spark, small_data, train_share=0.5, validation_share=0.3
    )
    sizes = dict(features_df.groupBy("split").count().collect())
    total = sum(sizes.values())
    assert (sizes["train"], total - sizes["test"]) == (
        int(total * 0.5),
        int(total * 0.8),
    )
    with pytest.raises(ValueError, match="leave one of the three splits nothing"):
        jobs.prepare_demand_features(spark, small_data, train_share=0.9)


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_audit_collected_during_write_avoids_rescan_and_matches_reference_sql(
    session, data, request
):
    classified_df = cleaning.classify_lines(
        read_table(session, request.getfixturevalue(data), INVOICE_LINES)
    )
    audited = cleaning.AuditedLines(classified_df)
    materialize(cleaning.select_clean_lines(audited.rows).select("quantity"))
    assert audited.audit().inputFiles() == []
    assert_same_rows(
        collect_records(audited.audit()),
        run_sql(demand_sql.CLEANING_AUDIT, request.getfixturevalue(data)),
    )
