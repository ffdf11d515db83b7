"""Tests for the model comparison statistics: a worked example, edge cases, and job outputs."""

import shutil
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import array
from shelfcast.operators import scores
from shelfcast.plans import comparison, report
from tests.support import make_dataframe, read_csv, collect_sorted_tuples, write_tables

# Published RMSE of six neural networks on five folds. The expected statistics below come from the same source.
WORKED_EXAMPLE = {
    "mlp": (59.6278, 51.3920, 66.8458, 56.1378, 63.0337),
    "lstm": (74.8472, 58.0611, 83.2729, 67.0941, 74.6265),
    "cnn_lstm": (74.8644, 58.0630, 83.4506, 67.2847, 74.6434),
    "cnn_gru": (75.4950, 58.0507, 83.1762, 67.5960, 75.1457),
    "gru": (75.2460, 58.2295, 83.0222, 67.6965, 74.8906),
    "tft": (68.3245, 58.8287, 76.0269, 84.6591, 86.7748),
}


def make_fold_scores(spark, scores_by_model, metric="rmse"):
    rows = [
        (model, fold, float(value))
        for model, values in scores_by_model.items()
        for fold, value in enumerate(values)
    ]
    return make_dataframe(spark, f"model string, fold int, {metric} double", rows)


def approx(*values):
    return pytest.approx(values, abs=1e-3)


def test_confidence_intervals_and_summary_match_worked_example(spark):
    scores_df = make_fold_scores(spark, WORKED_EXAMPLE)
    intervals_df = scores.confidence_intervals(scores_df, "rmse")
    assert (
        " ".join(
            model for _, model in collect_sorted_tuples(intervals_df, "place", "model")
        )
        == "mlp lstm cnn_lstm gru cnn_gru tft"
    )
    assert collect_sorted_tuples(intervals_df, "mean", "std", "ci_low", "ci_high")[
        0
    ] == approx(59.4074, 5.9889, 51.9713, 66.8436)
    assert collect_sorted_tuples(scores.summarize(scores_df, ["rmse"]), "mean", "std")[
        0
    ] == approx(59.4074, 5.3566)


def test_confidence_interval_is_null_for_single_score(spark):
    assert collect_sorted_tuples(
        scores.confidence_intervals(make_fold_scores(spark, {"a": [2]}), "rmse")
    ) == [("a", 1, 2, None, None, None, 1)]


def test_score_matrix_raises_on_conflicting_scores(spark):
    scores_df = make_dataframe(
        spark, "model string, fold int, rmse double", [("a", 1, 1.0), ("a", 1, 2.0)]
    )
    with pytest.raises(Exception, match="two different scores"):
        scores.score_matrix(scores_df, ["fold"], "rmse", ["a"]).collect()


def test_selection_policies_can_rank_models_differently(spark):
    schema = "model string, rmse double, mae double, r2 double, mape double, training_time double"
    models_df = make_dataframe(
        spark,
        schema,
        [("a", 1, 1, None, 1, 1), ("b", 1, 2, 0.5, 1, 1), ("c", 2, 1, 0.9, 1, 1)],
    )
    ranks_df = scores.leaderboard(models_df).select(
        "model", array("place_by_rmse", "place_by_r2", "place_by_rmse_r2")
    )
    assert dict(ranks_df.collect()) == {"a": [1, 3, 2], "b": [2, 2, 1], "c": [3, 1, 3]}


def test_report_includes_available_sections_and_flags_missing_ones(
    spark, awkward_data, tmp_path
):
    empty_report_df = report.assemble_final_report(
        spark, awkward_data, str(tmp_path), refresh=False
    )
    assert collect_sorted_tuples(
        empty_report_df, "section_no", "section", "available"
    ) == [(*entry, False) for entry in enumerate(report.SECTIONS, start=1)]

    # Write a deliberately malformed CSV report.
    (tmp_path / "model_comparison").mkdir()
    (tmp_path / "model_comparison" / "_SUCCESS").touch()
    (tmp_path / "model_comparison" / "part.csv").write_text("model,rmse\na,1,surplus\n")
    report_df = report.assemble_final_report(spark, awkward_data, str(tmp_path))
    missing_sections = {
        row.section for row in report_df.where("NOT available").collect()
    }
    assert missing_sections == {
        name for name in report.SECTIONS if name.startswith(("trained", "tuning"))
    }
    means = collect_sorted_tuples(
        report_df.where("section = 'ranking' AND field = 'mean'"), "item", "number"
    )
    assert dict(means) == pytest.approx(
        dict(
            collect_sorted_tuples(
                comparison.confidence_intervals(spark, awkward_data), "model", "mean"
            )
        )
    )
    assert len(read_csv(tmp_path / "final_report")) == report_df.count()


@pytest.mark.parametrize(
    ("present", "section"), [("fold_scores", "verdict"), ("invoice_lines", "cleaning")]
)
def test_report_handles_missing_input_table(
    spark, awkward_data, tmp_path, present, section
):
    shutil.copy(f"{awkward_data}/{present}.parquet", tmp_path)
    available_sections = {
        row.section
        for row in report.assemble_final_report(spark, str(tmp_path))
        .where("available")
        .collect()
    }
    assert available_sections & {"verdict", "cleaning"} == {section}


def test_comparison_supports_large_number_of_models(spark, tmp_path):
    model_names = [f"model-{i:04}" for i in range(1100)]
    rows = [
        {
            "model": name,
            "run_no": 1,
            "stock_code": "p",
            "fold": fold,
            "rmse": float(model_index + fold),
        }
        for model_index, name in enumerate(model_names)
        for fold in (1, 2)
    ]
    data_dir = write_tables(tmp_path, fold_scores=rows)
    assert collect_sorted_tuples(
        comparison.rank_groups(spark, data_dir), "mean_rank", "model"
    ) == list(enumerate(model_names, start=1))
    friedman_result = comparison.friedman_by_product(spark, data_dir).first()
    assert (friedman_result.statistic, friedman_result.best_model) == (
        pytest.approx(2 * 1099),
        model_names[0],
    )
    assert comparison.effect_sizes(spark, data_dir).count() == 1100 * 1099 // 2


def test_result_is_not_significant_at_stricter_alpha(spark, tmp_path):
    rows = [
        {"run_no": 1, "stock_code": "p"} | row.asDict()
        for row in make_fold_scores(spark, WORKED_EXAMPLE).collect()
    ]
    result = comparison.compare_models(
        spark, write_tables(tmp_path, fold_scores=rows), alpha=0.001
    ).first()
    assert (
        result.p_value < 0.05
        and not result.significant
        and result.nemenyi_differing == 0
    )


def test_smaller_alpha_never_adds_significant_pairs(spark, small_data):
    def get_significant_pairs(job, alpha):
        return set(
            collect_sorted_tuples(
                job(spark, small_data, alpha=alpha).where("significant"),
                "model_a",
                "model_b",
            )
        )

    assert get_significant_pairs(
        comparison.nemenyi_pairs, 0.01
    ) <= get_significant_pairs(comparison.nemenyi_pairs, None)
    assert get_significant_pairs(
        comparison.wilcoxon_by_product, 0.99
    ) > get_significant_pairs(comparison.wilcoxon_by_product, 0.05)
    with pytest.raises(ValueError, match="between 0 and 1"):
        comparison.rank_groups(spark, small_data, alpha=5)
