"""Sources and sinks: stored tables, the message transport and the database.

The event and result topics are message logs. On a cluster they are read with
Spark's Kafka source; the same records stored as a table (partition, offset,
broker time, key, value) are read with :mod:`sensorium.sources.tables`, so every
job runs unchanged over either.
"""
