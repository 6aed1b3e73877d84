"""Test models against NumPy reference results and on held-out years."""

import random

import numpy as np
import pandas as pd
import pytest

from terrapanel.catalog import FATALITIES_FEATURE
from terrapanel.frames import create_local_df
from terrapanel.models import imputation, violence
from tests.awkward import SCORES
from tests.support import fetch_sql_rows, write_table

CELL_SCHEMA = "iso3 STRING, country STRING, year INT, month INT, feature STRING, source STRING, value DOUBLE"
SCORE_COLUMNS = ", ".join(f"wri_{score} AS {score}" for score in SCORES)


def load_index_scores(input_dir: str) -> pd.DataFrame:
    return pd.DataFrame(
        fetch_sql_rows(
            f"SELECT iso3, year, {SCORE_COLUMNS} FROM index_rows WHERE has_code",
            input_dir,
        )
    )


def test_score_is_predicted_by_regression_on_other_scores_only(spark):
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, 200))
    train_pdf = pd.DataFrame(
        {"a": a, "b": a + b, "c": 5 + a - b + rng.normal(size=200)}
    )
    schema = "id INT, a DOUBLE, b DOUBLE, c DOUBLE"
    model = imputation.fit_score_model(
        create_local_df(spark, train_pdf.to_dict("records"), schema), list("abc")
    )
    test_rows = [
        {"id": 0, "a": 1, "b": 2, "c": 99},
        {"id": 1, "a": 1, "b": 2},
        {"id": 2, "a": 1},
        {"id": 3},
    ]
    predictions_df = (
        imputation.impute_scores(create_local_df(spark, test_rows, schema), model)
        .where("variable = 'c'")
        .orderBy("id")
    )

    def predict_ols(**predictors: float) -> float:
        weights, *_ = np.linalg.lstsq(
            train_pdf[list(predictors)].assign(constant=1), train_pdf.c
        )
        return weights @ [*predictors.values(), 1]

    expected = [
        predict_ols(a=1, b=2),
        predict_ols(a=1, b=2),
        predict_ols(a=1),
        predict_ols(),
    ]
    assert [row.predicted for row in predictions_df.collect()] == pytest.approx(
        expected, abs=1e-2
    )


def test_fit_with_missing_scores_matches_maximum_likelihood_estimate(spark):
    rng = np.random.default_rng(0)
    a = np.append(rng.normal(size=100), rng.normal(3, 2, size=300))
    b = 2 * a[:100] + rng.normal(size=100)
    rows = [
        {"a": a_value, "b": b_value}
        for a_value, b_value in zip(a, [*b, *[None] * 300], strict=True)
    ]
    model = imputation.fit_score_model(
        create_local_df(spark, rows, "a DOUBLE, b DOUBLE"), ["a", "b"]
    )
    # When only one score has missing values, the MLE is the complete-case regression applied to all rows.
    slope, intercept = np.polyfit(a[:100], b, 1)
    variance = np.var(b - slope * a[:100]) + slope**2 * a.var()
    assert model.means == pytest.approx(
        [a.mean(), intercept + slope * a.mean()], rel=0.01
    )
    assert (
        model.deviations**2 == pytest.approx([a.var(), variance], rel=0.01)
        and model.means[1] > b.mean() + 3
    )


def test_violence_examples_do_not_leak_current_month_or_current_year_annual_values(
    spark,
):
    months = [(2022, 12), (2023, 1), (2023, 2)]
    rows = [
        {"year": year, "month": month, "feature": FATALITIES_FEATURE, "value": month}
        for year, month in months
    ]
    rows += [
        {"year": year, "feature": "annual", "value": year}
        for year in (2021, 2022, 2023)
    ]
    examples_df = violence.examples(
        create_local_df(spark, (row | {"iso3": "AAA"} for row in rows), CELL_SCHEMA)
    )
    actual = {
        row.month: {name: round(np.sinh(x)) for name, x in row.latest.items()}
        for row in examples_df.collect()
    }
    assert actual == {
        1: {FATALITIES_FEATURE: 12, "annual": 2021},
        2: {FATALITIES_FEATURE: 1, "annual": 2022},
    }


def make_cells_with_signal(spark, holdout_sign: int):
    """Build cells where a high ``omen`` or an extreme ``swing`` predicts fatalities in the next month.

    ``fickle`` is a noisy copy of ``omen``, multiplied by ``holdout_sign`` in 2024.
    """
    rng, rows = random.Random(0), []
    for country in range(80):
        fatalities = 0
        for year, month in (
            (year, month) for year in (2022, 2023, 2024) for month in range(1, 13)
        ):
            monotonic = rng.gauss(0, 1)
            u_shaped = rng.gauss(0, 1)
            proxy = (monotonic + rng.gauss(0, 0.5)) * (
                holdout_sign if year == 2024 else 1
            )
            values = {
                FATALITIES_FEATURE: fatalities,
                "omen": monotonic,
                "swing": u_shaped,
                "fickle": proxy,
                "flat": 1,
            }
            key = {
                "iso3": f"C{country}",
                "year": year,
                "month": month,
                "source": "source",
            }
            rows += [
                key | {"feature": feature, "value": value}
                for feature, value in values.items()
            ]
            fatalities = 100 if monotonic > 0.5 or abs(u_shaped) > 1.5 else 0
    return create_local_df(spark, rows, CELL_SCHEMA)
