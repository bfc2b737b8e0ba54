"""Daily order volume forecasting."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, expr, greatest, lit

from tallyloom.execution import checkpoint, prevent_inlining
from tallyloom.functions.dates import iso_date
from tallyloom.sources.store import Replace, Store, read_table

FORECAST_START = date(2024, 12, 4)
HORIZON_DAYS = 28

DAYS_PER_YEAR = 365.25

# The flat baseline forecast is the mean over this many trailing days.
FLAT_DAYS = 28

# Regression terms and the prior scale of each coefficient, relative to the series' mean level.
TERM_PRIOR_SCALES = {
    "1": np.inf,
    f"offset / {DAYS_PER_YEAR}D": 0.1,
    **{f"IF(weekday(order_day) = {weekday}, 1, 0)": 0.3 for weekday in range(7)},
    **{
        f"{trig_fn}(2 * pi() * {harmonic} * offset / {DAYS_PER_YEAR}D)": 0.05
        for harmonic in (1, 2)
        for trig_fn in ("sin", "cos")
    },
}


def daily_order_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_day: date = FORECAST_START,
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily order counts from earlier history and return them alongside the actuals.

    The model regresses the square root of the daily count (to stabilise variance) on weekday,
    trend and yearly seasonality. It is trained on every day since the first order, with sample
    weights that have a one-year half-life. The mean absolute errors of the model and of a flat
    baseline are written to the ``forecast_error`` table.
    """
    counts = daily_order_counts(
        read_table(spark, data_dir, "order_headers"), first_day, days
    )
    history = counts.filter("offset < 0")
    (baseline,) = (
        history.filter(col("offset") >= -FLAT_DAYS).agg(avg("actual_orders")).first()
    )
    sqrt_forecast = sum(
        expr(term) * coef
        for term, coef in zip(TERM_PRIOR_SCALES, _fit_ridge(history).tolist())
    )
    forecast = counts.filter("offset >= 0").select(
        "order_day",
        "actual_orders",
        (greatest(sqrt_forecast, lit(0.0)) ** 2).alias("forecast_orders"),
    )

    errors = forecast.agg(
        expr("avg(abs(actual_orders - forecast_orders)) AS model_error"),
        avg(F.abs(col("actual_orders") - baseline)).alias("flat_error"),
    )
    Store(spark, output_dir).commit(Replace("forecast_error", errors))
    return forecast


def daily_order_counts(orders: DataFrame, first_day: date, days: int) -> DataFrame:
    """Return ``actual_orders`` for every ``order_day`` in the history and forecast horizon.

    ``offset`` is the number of days relative to ``first_day``.
    """
    # Parse dates after aggregating, so parsing runs once per distinct string instead of per order.
    counts = checkpoint(
        orders.groupBy("order_date")
        .count()
        .select("count", prevent_inlining(iso_date("order_date")).alias("order_day"))
        .filter("order_day IS NOT NULL")
    )
    (first_order_offset,) = counts.agg(
        datediff(F.min("order_day"), lit(first_day))
    ).first()
    offsets = orders.sparkSession.range(
        min(first_order_offset or 0, -FLAT_DAYS), days
    ).toDF("offset")
    calendar = offsets.withColumn(
        "order_day", lit(first_day) + col("offset").cast("int")
    )
    return checkpoint(
        calendar.join(counts, "order_day", "left").selectExpr(
            "offset", "order_day", "coalesce(count, 0) AS actual_orders"
        )
    )


def _fit_ridge(history: DataFrame) -> np.ndarray:
    """Fit ridge regression coefficients from sufficient statistics computed in a single pass.

    Each term's penalty is the ratio of the noise variance to its prior variance. A short or noisy
    history therefore shrinks to a nearly flat forecast, so no fallback model is needed.
    """
    columns = [*TERM_PRIOR_SCALES, "sqrt(actual_orders)"]
    weighted = history.selectExpr(
        f"CAST(array({', '.join(columns)}) AS array<double>) AS terms",
        f"pow(2, offset / {DAYS_PER_YEAR}D) AS weight",
    )
    sums = (
        weighted.selectExpr("*", "posexplode(terms) AS (place, term)")
        .groupBy("place")
        .agg(*(expr(f"sum(weight * term * terms[{i}])") for i in range(len(columns))))
    )
    moments = np.array(sorted(sums.collect()))[:, 1:]
    xtx = moments[:-1, :-1]
    xty = moments[:-1, -1]
    total_weight = moments[0, 0]
    if not xty.any():
        return np.zeros(len(TERM_PRIOR_SCALES))
    mean = xty[0] / total_weight
    mean_square = moments[-1, -1] / total_weight
    explained = xty @ np.linalg.lstsq(xtx, xty)[0] / total_weight
    relative_noise_var = np.clip((mean_square - explained) / mean / mean, 1e-6, 1e6)
    penalties = relative_noise_var / np.square(list(TERM_PRIOR_SCALES.values()))
    return np.linalg.solve(xtx + np.diag(penalties), xty)
