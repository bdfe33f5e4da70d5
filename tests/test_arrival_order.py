import datetime
import re

from sensorium.operators.lateness import with_max_before


def test_maximum_before_each_row_needs_no_task_with_all_seconds(spark):
    start = datetime.datetime(2024, 1, 1, 23, 59, 58)
    values = [5, 9, None, 3, 12, 1, 2, 20, 4]
    steps = [None, 0, 0, 1, 2, 3, 90_000, 90_000, 200_000]  # seconds after the start, over four days
    rows = [(None if s is None else start + datetime.timedelta(seconds=s), 0, i, v) for i, (s, v) in enumerate(zip(steps, values, strict=True))]
    readings = spark.createDataFrame(rows, "kafka_ts timestamp, kafka_partition int, kafka_offset long, value long")
    found = with_max_before(readings, "value", "before")
    assert [r.before for r in found.orderBy("kafka_offset").collect()] == [None, 5, 9, 9, 9, 12, 12, 12, 20]
    assert not re.search(r"windowspecdefinition\(_second#\d+L ASC", found._jdf.queryExecution().optimizedPlan().toString())
