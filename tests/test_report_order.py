"""Reports that promise an order return their rows in that order."""

import os

from fareflow.plans import marts, reports


def test_report_orders(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    prices = [r.price_usd for r in reports.cheapest_per_route_job(spark, data_dir).collect()]
    assert prices == sorted(prices) and prices
    days = [r.run_date for r in reports.price_movements_job(spark, data_dir).collect()]
    assert days == sorted(days, reverse=True) and days
    series = [(r.run_date, r.departure_date)
              for r in reports.route_price_series_job(spark, data_dir).collect()]
    assert series == sorted(series) and series
    keys = [(r.origin, r.destination, r.departure_date, r.run_date)
            for r in marts.ordered_trends(marts.price_trends_job(spark, data_dir)).collect()]
    assert keys == sorted(keys)
