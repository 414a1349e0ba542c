"""Tests for evaluation metrics and model rankings against hand-computed values."""

from datetime import date

import pytest

from shelfcast.operators.evaluation import median_leaderboard, score, selection_ranking
from tests.support import as_tuples

WEEK = date(2024, 3, 4)
PREDICTIONS_SCHEMA = (
    "model string, week date, quantile double, demand double, prediction double"
)


@pytest.mark.parametrize(
    ("quantile", "pinball"), [(0.1, 0.575), (0.5, 0.875), (0.9, 1.175)]
)
def test_metrics_match_hand_computed_values(spark, quantile, pinball):
    pairs = [(10.0, 12.0), (0.0, 0.0), (20.0, 15.0), (30.0, 30.0)]
    predictions_df = spark.createDataFrame(
        [("m", WEEK, quantile, *pair) for pair in pairs], PREDICTIONS_SCHEMA
    )
    assert score(predictions_df).first()[3:] == pytest.approx(
        (1.75, 7 / 60, -0.05, pinball, 0.75, 60, 57, 4)
    )


def test_model_with_zero_demand_has_null_score_and_ranks_last(spark):
    pairs_by_model = {"idle": (0.0, 0.0), "b": (100.0, 88.0), "a": (25.0, 22.0)}
    rows = [(model, WEEK, 0.5, *pair) for model, pair in pairs_by_model.items()]
    leaderboard_df = median_leaderboard(
        score(spark.createDataFrame(rows, PREDICTIONS_SCHEMA))
    )
    assert as_tuples(selection_ranking(leaderboard_df), "place", "model", "score") == [
        (1, "a", pytest.approx(0.15)),
        (2, "b", pytest.approx(0.15)),
        (3, "idle", None),
    ]
