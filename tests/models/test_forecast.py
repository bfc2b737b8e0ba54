from datetime import timedelta
from statistics import fmean

import pytest

from tallyloom.models.forecast import (
    FORECAST_START,
    daily_order_counts,
    daily_order_forecast,
)
from tallyloom.sources.store import read_table
from tests.helpers import (
    assert_same_rows,
    query_tables,
    collect_sorted_rows,
    read_stored_rows,
    write_tables,
)


def make_daily_orders(counts):
    """Build order rows from order counts keyed by day offset from FORECAST_START."""
    days = [
        FORECAST_START + timedelta(offset)
        for offset, n in counts.items()
        for _ in range(n)
    ]
    return [(order_id, day.isoformat()) for order_id, day in enumerate(days)]


def test_forecast_outperforms_mean_baseline(spark, medium_dir, output_dir):
    counts_sql = "SELECT order_date, count(*) FROM order_headers GROUP BY order_date"
    counts = dict(query_tables(medium_dir, counts_sql).fetchall())
    days = [FORECAST_START + timedelta(offset) for offset in range(-28, 28)]
    actual = [counts.get(day.isoformat(), 0) for day in days]

    rows = collect_sorted_rows(
        daily_order_forecast(spark, medium_dir, output_dir=output_dir)
    )
    assert [row[:2] for row in rows] == list(zip(days, actual))[28:]
    model_error = fmean(abs(orders - forecast) for _, orders, forecast in rows)
    baseline_error = fmean(abs(orders - fmean(actual[:28])) for orders in actual[28:])
    assert model_error <= 0.85 * baseline_error
    (report,) = read_stored_rows(spark, output_dir, "forecast_error")
    assert report == pytest.approx((model_error, baseline_error))


def test_learns_weekly_seasonality_without_data_leakage(spark, tmp_path):
    history = {offset: 1 if offset % 7 < 2 else 9 for offset in range(-140, 0)}
    forecasts = [
        daily_order_forecast(
            spark,
            write_tables(tmp_path / name, order_headers=make_daily_orders(counts)),
        )
        for name, counts in (("quiet", history), ("busy", {**history, 0: 500, 40: 500}))
    ]
    history_only, with_future_orders = (
        forecast.drop("actual_orders") for forecast in forecasts
    )
    expected = [pytest.approx(history[offset - 28], abs=0.05) for offset in range(28)]
    assert [orders for _, orders in collect_sorted_rows(history_only)] == expected
    assert_same_rows(with_future_orders, collect_sorted_rows(history_only))


def test_uses_full_twelve_year_history(spark, tmp_path):
    history = {offset: 1 if offset % 7 else 4 for offset in range(-12 * 365, 0)}
    data_dir = write_tables(tmp_path, order_headers=make_daily_orders(history))
    counts = daily_order_counts(
        read_table(spark, data_dir, "order_headers"), FORECAST_START, 0
    )
    assert dict(counts.select("offset", "actual_orders").collect()) == history
    forecast = [
        orders
        for *_, orders in collect_sorted_rows(daily_order_forecast(spark, data_dir))
    ]
    assert forecast == [
        pytest.approx(history[offset - 28], abs=0.01) for offset in range(28)
    ]


@pytest.mark.parametrize(
    "counts",
    [{}, {3: 2}, {-1: 28}, {-700_000: 1, -2000: 1}, dict.fromkeys(range(-60, 0), 1)],
    ids=["no orders", "only later ones", "one day", "stray old dates", "constant"],
)
def test_forecast_is_bounded_for_sparse_history(spark, tmp_path, counts):
    forecast = daily_order_forecast(
        spark, write_tables(tmp_path, order_headers=make_daily_orders(counts))
    )
    assert [0 <= orders <= 1.001 for *_, orders in collect_sorted_rows(forecast)] == [
        True
    ] * 28
