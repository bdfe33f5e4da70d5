"""The device register: loads at the same time, overlapping and repeated, and merging in between."""

import tempfile
from concurrent.futures import ThreadPoolExecutor

from sensorium.operators import register
from sensorium.plans.devices import DEVICE_REGISTER_SQL
from sensorium.sources import tables
from tests.support import assert_same_rows, data_dir, run_sql


def test_overlapping_loads_at_once_give_the_register_of_one_load(spark):
    d, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/register"
    records = tables.sensor_messages(spark, d)
    parts = [records.where(f"kafka_offset % 4 IN ({n}, {(n + 1) % 4})") for n in range(4)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda part: register.load_devices(part, folder), parts))
    expected = run_sql(d, DEVICE_REGISTER_SQL)
    for step in (lambda: None, lambda: register.merge_parts(spark, folder), lambda: register.load_devices(parts[0], folder)):
        step()
        assert_same_rows(register.read_register(spark, folder), expected, ["device_id"])
