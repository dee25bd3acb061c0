"""Range forecasting on Spark: from a behaviour log to ranked prediction intervals.

Modules:

* ``sources``    -- reading, validating and storing logs, panels and predictions;
* ``operators``  -- DataFrame-to-DataFrame steps (rollup, windows, split, bounds, metrics, ...);
* ``functions``  -- shared column expressions;
* ``plans``      -- composed jobs (panel build, model table, leaderboard, experiment);
* ``streaming``  -- incremental ingest and rollup of an arriving log;
* ``jobs``       -- one runnable job per query over a folder of tables.
"""
