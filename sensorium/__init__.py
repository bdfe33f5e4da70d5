"""sensorium: sensor-telemetry analytics on Spark.

The library turns raw message-topic records of sensor readings into per-window
summaries (mean temperature, exact median humidity), keeps the device-type
dimension, audits producers and replays event-time semantics, in batch and in
Structured Streaming. Every function takes and returns DataFrames or Columns;
nothing is collected to the Spark driver except small, size-checked lookups.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
