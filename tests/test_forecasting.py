"""Tests for training examples and yearly model selection, neither of which may leak future data."""

import random

import numpy as np
import pytest

from terrapanel.catalog import FATALITIES_FEATURE
from terrapanel.frames import create_local_df
from terrapanel.models import forecasting
from terrapanel.models.forecasting import CandidateModel
from terrapanel.operators.cells import CELL_SCHEMA


def test_model_selection_and_predictions_do_not_leak_future_data(spark):
    def collect_predictions(future_multiplier: int) -> set:
        rng = random.Random(0)
        cells = [
            {
                "iso3": code,
                "year": year,
                "month": month,
                "feature": feature,
                "value": rng.randint(0, 9) * len(code),
            }
            for code in ("A", "BB", "CCCCC")
            for year in (2019, 2020, 2021)
            for feature, month in [
                ("annual_score", None),
                *((FATALITIES_FEATURE, month) for month in range(1, 13)),
            ]
        ]
        for cell in cells:
            cell["value"] *= 50 ** ((cell["month"] or 0) % 2)
            cell["value"] *= (
                future_multiplier if cell["year"] == 2021 and cell["month"] != 1 else 1
            )
        examples_df, feature_names = forecasting.build_examples(
            create_local_df(spark, cells, CELL_SCHEMA), horizons=(1, 6)
        )
        selected_df = forecasting.evaluate_candidates(
            examples_df, feature_names, first_year=2019
        ).filter("chosen")
        predictions_df = (
            forecasting.predict(examples_df, feature_names, selected_df)
            .filter("year < 2021 OR month = 1")
            .drop("actual")
        )
        return set(predictions_df.collect())

    predictions = collect_predictions(1)
    assert predictions == collect_predictions(1_000) and len(predictions) == 3 * 25 * 2
    assert all(
        row.predicted == round(row.level, 6) for row in predictions if row.year == 2019
    )
    assert any(row.model.startswith("ridge") for row in predictions if row.year == 2021)


def test_gram_matrix_fit_matches_ridge_regression_on_raw_rows():
    rows = np.column_stack(
        [np.ones(200), np.random.default_rng(0).normal(3, 1, (200, 5))]
    )
    penalty_matrix = np.sqrt(0.1 * len(rows)) * np.eye(5)[1:]
    expected, *_ = np.linalg.lstsq(
        np.vstack([rows[:, :-1], penalty_matrix]), np.append(rows[:, -1], np.zeros(4))
    )
    assert CandidateModel("all", 0.1).fit(
        rows.T @ rows, list("1abcd")
    ) == pytest.approx(expected, abs=1e-8)
