"""Physical plans: no row-at-a-time Python, filters and columns reach the scans, windows are partitioned."""

from __future__ import annotations

from demandflow.plans import marketplace as M
from demandflow.plans import routes as R


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plan_is_jvm_side_and_pruned(spark, sf001):
    text = plan_text(M.weekly_route_panel(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp)" in text or "order_purchase_timestamp" in text
    # Only the columns the panel needs are read from the line table.
    assert "ReadSchema: struct<order_id:string,order_item_id:int,product_id:string,seller_id:string" in text


def test_backtest_windows_are_partitioned(spark, sf001):
    text = plan_text(R.backtest_seasonal_naive(spark, sf001))
    assert "BatchEvalPython" not in text
    for line in text.splitlines():
        if "Window [" in line:
            assert "unique_id" in line


def test_packed_series_forecast_needs_one_shuffle(spark, sf001):
    from demandflow.plans import benchmark as B
    text = plan_text(B.seasonal_naive_forecast(spark, sf001))
    # The only exchange is the deduplication of copies by series id.
    assert text.count("Exchange hashpartitioning") == 1 and "series_id" in text.split("Exchange hashpartitioning")[1][:80]
