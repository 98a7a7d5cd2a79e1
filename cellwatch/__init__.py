"""cellwatch: battery-fleet telemetry analytics on Apache Spark.

Profiles and cleans electric-vehicle battery telemetry, detects anomalies,
engineers model features, trains and evaluates state-of-health regressors with
MLlib, forecasts degradation and reports on the fleet. Every operator is a lazy
``DataFrame -> DataFrame`` function; jobs in :mod:`cellwatch.plans` read the
stored tables from a folder and return result DataFrames.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
