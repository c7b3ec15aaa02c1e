"""Forecast a title's unit sales one quarter ahead."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.series import (
    QUARTER_WINDOW,
    SERIES_KEYS,
    convert_quarters_to_dates,
    filter_series_rows,
)
from tallyhouse.functions.dates import quarter_number
from tallyhouse.learning.linear import EvaluationResult, fit_regression
from tallyhouse.storage.scratch import materialize

logger = logging.getLogger(__name__)

# To avoid leakage, use only the calendar and data reported before the forecast quarter.
_FEATURES = {
    **{
        f"season_{number + 1}": f"pmod(quarter, 4) = {number}" for number in range(1, 4)
    },
    # Under power-law decay, the quarter-over-quarter log change is proportional to this term.
    "ageing": "ln((age + 1) / age)",
    # Recent sales are a small share of lifetime sales if a title was already old when first listed.
    "freshness": "least(previous.units / greatest(previous.ltd, 1), 1)",
    # Regional sales that do not sum to the total indicate that the total was parsed incorrectly.
    "misreading": "if(previous.regions > 0, ln(previous.regions / previous.units), 0)",
}
# Clip the predicted log change from the previous quarter to plus or minus this value.
_MAX_LOG_CHANGE = 10.0


def forecast_units(silver: DataFrame, test_from: date) -> EvaluationResult:
    """Fit a model of quarter-over-quarter unit changes and forecast from ``test_from`` onward.

    Each example is a quarter in which a series has positive sales, as did the previous quarter.
    The model is a linear regression on the log of their ratio. The metrics are the mean absolute
    log errors of the forecast and of a naive baseline that repeats the previous quarter.

    Args:
        silver: The cleaned sales rows.
        test_from: The first day of the first test quarter. Training uses only earlier quarters.
    """
    examples = materialize(_build_examples(silver))
    is_test = F.col("quarter_start") >= F.to_date(F.lit(test_from.isoformat()))
    target = "ln(actual_units / previous_units)"
    model = fit_regression(examples.filter(~is_test), list(_FEATURES), target)
    log_change = F.greatest(
        F.lit(-_MAX_LOG_CHANGE), F.least(F.lit(_MAX_LOG_CHANGE), model.margin())
    )
    forecasts = (
        examples.filter(is_test)
        .withColumn("predicted_units", F.col("previous_units") * F.exp(log_change))
        .drop(*_FEATURES)
    )
    errors = forecasts.selectExpr(
        "avg(abs(ln(predicted_units / actual_units))) AS forecast_error",
        "avg(abs(ln(previous_units / actual_units))) AS repeat_error",
    )
    result = EvaluationResult(model, forecasts, errors.first().asDict())
    logger.info("forecasts from %s on: %s", test_from, result.metrics)
    return result


def _build_examples(silver: DataFrame) -> DataFrame:
    examples = (
        filter_series_rows(silver)
        .groupBy(*SERIES_KEYS, quarter_number("snapshot_date").alias("quarter"))
        .agg(
            F.expr("max(global_sales) AS units"),
            F.expr("max(ltd_global_sales) AS ltd"),
            F.expr("max(double(japan_sales) + outside_japan_sales) AS regions"),
        )
        .selectExpr(
            "*",
            f"quarter - min(quarter) OVER ({QUARTER_WINDOW}) AS age",
            f"lag(struct(quarter, units, ltd, regions)) OVER ({QUARTER_WINDOW}) AS previous",
        )
        .filter("units > 0 AND previous.units > 0 AND previous.quarter = quarter - 1")
        .selectExpr(
            *SERIES_KEYS,
            "quarter AS quarter_start",
            "previous.units AS previous_units",
            "units AS actual_units",
            *(f"{feature} AS {name}" for name, feature in _FEATURES.items()),
        )
    )
    return convert_quarters_to_dates(examples, "quarter_start")
