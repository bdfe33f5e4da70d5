"""Options of the Kafka source and sink, which need no broker to be checked."""

from sensorium.sources import kafka


def test_a_consumer_starts_at_the_latest_position_unless_told_otherwise():
    assert kafka.source_options("host:9092", "events") == {
        "kafka.bootstrap.servers": "host:9092",
        "subscribe": "events",
        "startingOffsets": "latest",
    }
    timed = kafka.source_options("host:9092", "events", starting_timestamp_ms=5, group_id="g", min_partitions=16, extra={"failOnDataLoss": "false"})
    assert timed == {
        "kafka.bootstrap.servers": "host:9092",
        "subscribe": "events",
        "startingTimestamp": "5",
        "kafka.group.id": "g",
        "minPartitions": "16",
        "failOnDataLoss": "false",
    }


def test_the_sink_names_topic_and_checkpoint():
    assert kafka.sink_options("host:9092", "results") == {"kafka.bootstrap.servers": "host:9092", "topic": "results"}
    assert kafka.sink_options("host:9092", "results", "/c")["checkpointLocation"] == "/c"


def test_published_messages_are_keyless(spark):
    stream = spark.readStream.format("rate").load().selectExpr("CAST(value AS STRING) AS value", "timestamp AS window_start")
    assert kafka.topic_stream_writer(stream, "host:9092", "results")._df.columns == ["value"]
