"""wearcast: equipment-failure risk from sensor readings and event logs, on Spark.

The package is a set of DataFrame operators: assemble one timeline per machine from
telemetry and event logs, profile and check it, build rolling-window features and
failure labels, select features, fit and evaluate a logistic-regression model,
explain it, and score batches or streams of requests.
"""

__all__ = ["spec"]
