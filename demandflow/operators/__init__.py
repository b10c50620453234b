"""DataFrame operators, one module per area of the workflow.

* ``clean``    - rule-driven cleaning of raw exports and quality reports.
* ``geo``      - postal regions, centroids and entity-to-region maps.
* ``panel``    - order-line facts, weekly route panels, filtering, gap filling and splits.
* ``series``   - packed benchmark series: unpacking, tails and holdout windows.
* ``features`` - calendar, cyclic and positional encodings, scaling, lags and training windows.
* ``augment``  - trend, seasonality, noise, blending, mixup, level shifts and spikes.
* ``forecast`` - seasonal naive, a caller's model, the global linear model, recursion and ensembles.
* ``evaluate`` - KPIs, MASE, pooled metrics, backtest grids, score matrices and rankings.
* ``network``  - freight rate, cost matrix, capacity and capacity-limited facility location.
"""
