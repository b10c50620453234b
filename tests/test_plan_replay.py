"""Past periods planned again on their forecast."""

from __future__ import annotations

from demandflow.operators import network as N


def test_given_hubs_cost_what_their_plan_says(spark):
    costs = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 4.0), ("b", "x", 3.0), ("b", "y", 2.0)], "facility string, destination string, unit_cost double")
    demand = spark.createDataFrame([(1, "x", 6.0), (1, "y", 2.0)], "month_idx int, destination string, demand double")
    capacity = spark.createDataFrame([(1, 8.0, 5.0)], "month_idx int, total_demand double, capacity double")
    for hubs, cost in ((["a", "b"], 5 * 1.0 + 1 * 3.0 + 2 * 2.0), (["a"], None)):
        sets = spark.createDataFrame([(1, hubs)], "month_idx int, hubs array<string>")
        assert N.transport_costs(sets, demand, costs, capacity).first().transport_cost == cost
