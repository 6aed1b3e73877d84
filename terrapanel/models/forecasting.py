"""Forecast a country's fatality *level*, ``ln(1 + deaths)``, with model selection repeated for each year.

All candidates are linear, so both their fit and their error over any time range follow from the Gram matrix of inputs
and target, which is additive across periods. A single pass over the examples therefore covers every candidate, year
and horizon, and only the Gram matrices are collected to the driver.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.catalog import FATALITIES_FEATURE
from terrapanel.errors import TooManyRowsError
from terrapanel.frames import collect_bounded, create_local_df
from terrapanel.functions.aggregates import DECIMALS
from terrapanel.functions.months import MONTH_INDEX
from terrapanel.functions.quoting import to_columns, sql_literals
from terrapanel.models import products
from terrapanel.models.violence import INPUT_FEATURES, aggregate_monthly_features
from terrapanel.operators.reshape import collect_feature_names
from terrapanel.sources.folders import materialize

# Examples are aggregated by the quarter of their target month. This many recent quarters are held out for validation.
VALIDATION_QUARTERS = 4
LOOKBACK_MONTHS = (1, 2, 3, 6, 12, 36)
MAX_PRODUCTS = 20_000_000
MAX_YEARS = 1_000

TRIAL_SCHEMA = """
    year INT, horizon INT, model STRING, input_set STRING, penalty DOUBLE, training_examples BIGINT,
    validation_examples BIGINT, validation_mse DOUBLE, chosen BOOLEAN, weights MAP<STRING, DOUBLE>"""

_LAG_FEATURES = {
    f"{feature}_past_{span}": (feature, span)
    for feature in INPUT_FEATURES
    for span in LOOKBACK_MONTHS
}


@dataclass(frozen=True)
class CandidateModel:
    """A ridge regression on an input set or, without a ``penalty``, a baseline that returns the input of that name."""

    input_set: str
    penalty: float | None = None

    @property
    def name(self) -> str:
        return (
            self.input_set
            if self.penalty is None
            else f"ridge_{self.input_set}_{self.penalty:g}"
        )

    def fit(self, sums: np.ndarray, inputs: Sequence[str]) -> np.ndarray:
        """Return one weight per input. In the Gram matrix ``sums``, the intercept comes first and the target last."""
        weights = np.zeros(len(inputs))
        if self.penalty is None:
            weights[inputs.index(self.input_set)] = 1
            return weights
        count = {
            "deaths": len(LOOKBACK_MONTHS),
            "conflict": len(_LAG_FEATURES),
            "all": len(inputs) - 1,
        }[self.input_set]
        cols = slice(1, count + 1)
        means = sums[0] / sums[0, 0]
        covariance = sums / sums[0, 0] - np.outer(means, means)
        weights[cols] = np.linalg.solve(
            covariance[cols, cols] + self.penalty * np.eye(count), covariance[cols, -1]
        )
        weights[0] = means[-1] - weights @ means[:-1]
        return weights.round(DECIMALS)


# Ordered by complexity, so ties go to the simplest model. The first is the naive (no-change) baseline.
CANDIDATE_MODELS = (
    *(CandidateModel(f"{FATALITIES_FEATURE}_past_{span}") for span in (1, 3, 12)),
    *(
        CandidateModel(inputs, penalty)
        for inputs in ("deaths", "conflict", "all")
        for penalty in (1.0, 0.1, 0.01)
    ),
)


def build_examples(
    cells: DataFrame, horizons: Sequence[int]
) -> tuple[DataFrame, list[str]]:
    """Return the materialized examples and the names of their ``inputs``.

    There is one row per country, month and horizon where both the current and the target level are known. The inputs
    are trailing averages of the conflict count levels over several lookback windows, and the current month's value of
    every feature, with annual features lagged by one year. Missing inputs are filled with 0.
    """
    features = collect_feature_names(cells)
    window_spec = "PARTITION BY iso3 ORDER BY month_index"
    levels = {
        feature: F.expr(f"log1p(IF({feature} < 0, 0, {feature}))")
        for feature in INPUT_FEATURES
    }
    rolling_means = (
        f"avg({feature}) OVER ({window_spec} RANGE BETWEEN {span - 1} PRECEDING AND CURRENT ROW) AS {name}"
        for name, (feature, span) in _LAG_FEATURES.items()
    )
    latest = f"transform(array({sql_literals(features)})::ARRAY<STRING>, feature -> try_element_at(levels, feature))"
    inputs = f"transform(array(1D, {', '.join(_LAG_FEATURES)}) || {latest}, value -> coalesce(value, 0)) AS inputs"
    lead_expr = f"max({FATALITIES_FEATURE}) OVER ({window_spec} RANGE BETWEEN {{0}} FOLLOWING AND {{0}} FOLLOWING)"
    targets = ", ".join(
        f"struct({horizon} AS horizon, {lead_expr.format(horizon)} AS actual)"
        for horizon in horizons
    )
    examples = (
        aggregate_monthly_features(cells)
        .withColumns(levels)
        .selectExpr("*", *rolling_means, f"array({targets}) AS outcomes")
        .selectExpr(
            "iso3",
            "year",
            "month",
            f"{FATALITIES_FEATURE} AS level",
            inputs,
            "outcomes",
        )
        .selectExpr("* EXCEPT (outcomes)", "inline(outcomes)")
        .filter("level IS NOT NULL AND actual IS NOT NULL")
    )
    return materialize(examples), [
        "constant",
        *_LAG_FEATURES,
        *(f"latest_{feature}" for feature in features),
    ]


def evaluate_candidates(
    rows: DataFrame, inputs: Sequence[str], first_year: int
) -> DataFrame:
    """Return a ``TRIAL_SCHEMA`` row per candidate for each year and horizon with examples from ``first_year`` onward.

    Only examples whose target month precedes the year are used. Candidates are trained on the earlier quarters and
    validated on the most recent ones, at most half of the total. The best is then refitted on all of them and gets
    ``weights``. If there is too little data to validate on, the no-change baseline is selected.
    """
    years = collect_bounded(
        rows.filter(f"year >= {first_year}").select("year", "horizon").distinct(),
        MAX_YEARS,
        "years",
    )
    matrices = _gram_matrices_by_quarter(rows, len(inputs) + 1)
    results = []
    for year, horizon in sorted(years):
        history = [
            matrix
            for (h, quarter), matrix in sorted(matrices.items())
            if h == horizon and quarter < 4 * year
        ]
        results += (
            {"year": year, "horizon": horizon} | trial
            for trial in _compare_candidates(history, inputs)
        )
    return create_local_df(rows.sparkSession, results, TRIAL_SCHEMA)


def predict(rows: DataFrame, inputs: Sequence[str], models: DataFrame) -> DataFrame:
    """Score examples with the selected ``models``, adding ``model`` and ``predicted``. Unmatched rows are dropped."""
    weights = f"transform(array({sql_literals(inputs)}), name -> coalesce(try_element_at(weights, name), 0)) AS weights"
    dot_product = "aggregate(zip_with(inputs, weights, (value, weight) -> value * weight), 0D, (sum, term) -> sum + term)"
    joined = rows.join(
        models.selectExpr("year", "horizon", "model", weights), ["year", "horizon"]
    )
    return joined.selectExpr(
        "* EXCEPT (inputs, weights)",
        f"round(greatest({dot_product}, 0), 6) AS predicted",
    )


def compute_error_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the mean squared error of the model and of the no-change baseline per year and horizon."""
    aggregates = to_columns(
        "count(*) AS examples",
        "avg(power(predicted - actual, 2)) AS model_mse",
        "avg(power(level - actual, 2)) AS unchanged_mse",
    )
    return predictions.groupBy("year", "horizon", "model").agg(*aggregates)


def _gram_matrices_by_quarter(
    rows: DataFrame, width: int
) -> Mapping[tuple[int, int], np.ndarray]:
    """Compute the Gram matrix of inputs and target for each horizon and target quarter."""
    quarter_expr = f"({MONTH_INDEX} + horizon - 1) DIV 3 AS period"
    with_period = rows.selectExpr(
        "horizon", quarter_expr, "inputs || array(actual) AS values"
    )
    if (
        with_period.select("horizon", "period").distinct().count() * width**2
        > MAX_PRODUCTS
    ):
        raise TooManyRowsError(
            f"So many features over so many quarters make more than {MAX_PRODUCTS} sums of products"
        )
    totals = (
        with_period.mapInArrow(products.sum_products, products.SCHEMA)
        .selectExpr("horizon", "period", "posexplode(products) AS (place, product)")
        .groupBy("horizon", "period", "place")
        .sum("product")
        .toArrow()
    )
    horizon, period, flat_index, product = (
        column.to_numpy() for column in totals.columns
    )
    order = np.lexsort((flat_index, period, horizon)).reshape(-1, width, width)
    return {
        (horizon[indices[0, 0]], period[indices[0, 0]]): product[indices]
        for indices in order
    }


def _compare_candidates(
    matrices: Sequence[np.ndarray], inputs: Sequence[str]
) -> Iterator[dict]:
    split = len(matrices) - min(VALIDATION_QUARTERS, len(matrices) // 2)
    zeros = np.zeros((len(inputs) + 1,) * 2)
    training = sum(matrices[:split], zeros)
    validation = sum(matrices[split:], zeros)

    def compute_validation_mse(candidate: CandidateModel) -> float | None:
        if not validation[0, 0]:
            return None
        residual_weights = np.append(candidate.fit(training, inputs), -1)
        return round(
            residual_weights @ validation @ residual_weights / validation[0, 0],
            DECIMALS,
        )

    mse_by_candidate = {
        candidate: compute_validation_mse(candidate) for candidate in CANDIDATE_MODELS
    }
    best = min(mse_by_candidate, key=lambda candidate: mse_by_candidate[candidate] or 0)
    for candidate, mse in mse_by_candidate.items():
        weights = (
            candidate.fit(training + validation, inputs) if candidate == best else ()
        )
        yield vars(candidate) | {
            "model": candidate.name,
            "training_examples": int(training[0, 0]),
            "validation_examples": int(validation[0, 0]),
            "validation_mse": mse,
            "chosen": candidate == best,
            "weights": {
                name: weight for name, weight in zip(inputs, weights) if weight
            },
        }
