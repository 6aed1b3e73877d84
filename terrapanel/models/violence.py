"""Baseline logistic regression that predicts whether a country's next month reaches the fatality threshold.

The inputs are rolling averages of conflict counts and the previous month's value of every feature from every source.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from terrapanel.catalog import DEADLY_MONTH_MIN_FATALITIES, FATALITIES_FEATURE
from terrapanel.frames import collect_bounded
from terrapanel.functions.aggregates import DECIMALS
from terrapanel.functions.months import MONTH_INDEX
from terrapanel.functions.quoting import to_columns, literal
from terrapanel.operators.reshape import monthly
from terrapanel.operators.signals import once_known
from terrapanel.sources.folders import materialize
from terrapanel.sources.sizing import repartition_by_size

# Monthly counts used for the rolling averages, and the window lengths in months.
INPUT_FEATURES = (
    FATALITIES_FEATURE,
    "political_violence_events",
    "civilian_targeting_fatalities",
    "demonstration_events_events",
)
LOOKBACK_MONTHS = (1, 3, 12)
# MLlib's generalized linear models support at most 4,096 features.
MAX_FEATURES = 4_000

_INPUT_COLUMNS = [
    f"{feature}_past_{months}"
    for feature in INPUT_FEATURES
    for months in LOOKBACK_MONTHS
] + ["deadly_share"]


def _lookback_window(months: int) -> str:
    return f"OVER (PARTITION BY iso3 ORDER BY month_index RANGE BETWEEN {months} PRECEDING AND 1 PRECEDING)"


def aggregate_monthly_features(cells: DataFrame) -> DataFrame:
    """Aggregate by country code and month into ``INPUT_FEATURES`` totals and a ``levels`` map of all features.

    A level is the asinh of the mean across a code's country name variants. Annual features are lagged by one year and
    expanded to months as one array per year. The only shuffle is by ``iso3``, so downstream windows can reuse it.
    """
    sum_exprs = (
        f"sum(total) FILTER (WHERE feature = '{feature}') AS {feature}"
        for feature in INPUT_FEATURES
    )
    period_features = (
        repartition_by_size(once_known(cells), "iso3")
        .groupBy("iso3", "year", "month", "feature")
        .agg(*to_columns("sum(value) AS total", "asinh(avg(value)) AS level"))
        .groupBy("iso3", "year", "month")
        .agg(*to_columns("collect_list(struct(feature, level)) AS levels", *sum_exprs))
    )
    aggregates = to_columns(
        f"{MONTH_INDEX} AS month_index",
        "map_from_entries(flatten(collect_list(levels))) AS levels",
        *(f"sum({feature}) AS {feature}" for feature in INPUT_FEATURES),
    )
    return monthly(period_features).groupBy("iso3", "year", "month").agg(*aggregates)


def examples(cells: DataFrame) -> DataFrame:
    """Build one labeled example per country code and month with known fatalities for that month and the previous one.

    All input windows end at the previous month to prevent leakage of ``outcome``. The ``latest`` map holds the previous
    month's features, asinh-scaled to compress heavy tails. Annual features come from the year before that month.
    """
    rolling_avg_exprs = (
        f"log1p(greatest(avg({feature}) {_lookback_window(months)}, 0)) AS {feature}_past_{months}"
        for feature in INPUT_FEATURES
        for months in LOOKBACK_MONTHS
    )
    return (
        aggregate_monthly_features(cells)
        .selectExpr(
            "*", f"{FATALITIES_FEATURE} >= {DEADLY_MONTH_MIN_FATALITIES} AS outcome"
        )
        .selectExpr(
            "*", "lag(levels) OVER (PARTITION BY iso3 ORDER BY month_index) AS latest"
        )
        .selectExpr(
            "*",
            *rolling_avg_exprs,
            f"avg(int(outcome)) {_lookback_window(12)} AS deadly_share",
            f"count(outcome) {_lookback_window(1)} AS follows_on",
        )
        .filter("outcome IS NOT NULL AND follows_on = 1")
        .selectExpr(
            "iso3",
            "year",
            "month",
            "outcome",
            "double(outcome) AS label",
            "latest",
            *_INPUT_COLUMNS,
        )
    )


def compute_base_rate(training_df: DataFrame) -> float:
    """Return the fraction of positive examples, or 0.5 if the training set is empty."""
    return training_df.selectExpr("coalesce(avg(label), 0.5D)").first()[0]


def fit(training_df: DataFrame, base_rate: float) -> PipelineModel:
    """Fit a model that adds ``probability`` to :func:`examples`. Falls back to ``base_rate`` if a class is missing."""
    if base_rate in (0, 1) or training_df.isEmpty():
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {base_rate}D AS probability FROM __THIS__"
                )
            ]
        )
    feature_means = (
        training_df.selectExpr("explode(latest)")
        .groupBy("key")
        .agg(*to_columns(f"round(avg(value), {DECIMALS})"))
    )
    # Center the features so that filling missing values with zero is equivalent to mean imputation.
    centered_exprs = {
        f"latest_{index}": f"coalesce(try_element_at(latest, {literal(feature)}) - ({mean!r}D), 0) AS latest_{index}"
        for index, (feature, mean) in enumerate(
            sorted(collect_bounded(feature_means, MAX_FEATURES, "features"))
        )
    }
    feature_extractor = SQLTransformer(
        statement=f"SELECT *, {', '.join(centered_exprs.values())} FROM __THIS__"
    )
    assembler = VectorAssembler(
        inputCols=[*_INPUT_COLUMNS, *centered_exprs], outputCol="features"
    )
    # Iteratively reweighted least squares needs about ten passes over the data, whereas gradient methods need dozens.
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=1e-3, predictionCol="probability"
    )
    training_vectors = materialize(
        assembler.transform(feature_extractor.transform(training_df)).select(
            "label", "features"
        )
    )
    return PipelineModel(
        [feature_extractor, assembler, regression.fit(training_vectors)]
    )


def score(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Return each example's outcome and predicted probability, rounded to remove noise from summation order."""
    return model.transform(examples_df).selectExpr(
        "iso3", "year", "month", "outcome", "round(probability, 6) AS probability"
    )


def compute_brier_scores(predictions: DataFrame, base_rate: float) -> DataFrame:
    """Compute Brier scores for the model and for a baseline that always predicts ``base_rate``."""
    return predictions.selectExpr(
        "count(*) AS examples",
        "avg(power(probability - int(outcome), 2)) AS model_brier",
        f"avg(power({base_rate!r}D - int(outcome), 2)) AS baseline_brier",
    )
