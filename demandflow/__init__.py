"""demandflow: demand forecasting and warehouse planning on Spark DataFrames.

The package turns raw marketplace exports into weekly demand panels per
origin-destination route, derives model features and augmented training
series, forecasts every series in parallel, scores the forecasts and chooses
capacity-limited warehouses per planning month.

Layout:

* ``functions`` - Column expressions (id and postal-code cleaning, week start,
  great-circle distance, keyed random draws).
* ``sources``   - declared schemas, table readers and writers.
* ``operators`` - DataFrame-to-DataFrame building blocks, one module per area.
* ``plans``     - end-to-end jobs that read the raw tables from a folder.
* ``streaming`` - the route panel maintained from a stream of order lines.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
