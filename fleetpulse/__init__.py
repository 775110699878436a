"""fleetpulse: a Spark-native server-metrics engine.

Keyed JSON metric samples are parsed and validated, bad records are set aside,
per-host statistics are kept over tumbling event-time windows with a grace
period for late data, threshold alerts are raised, summaries are stored as
time-series points, and dashboard panels are answered over those points.
Batch and Structured Streaming share the same DataFrame operators.
"""

__version__ = "0.1.0"
