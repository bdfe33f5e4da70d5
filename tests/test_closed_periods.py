"""Jobs over closed periods and the calibration: reference SQL, exact values, batches and restarts."""

import tempfile
from fractions import Fraction

import pandas as pd
import pytest

from sensorium.operators.distribution import exact_distribution
from sensorium.plans.devices import sensor_drift_report
from sensorium.streaming import calibration
from sensorium.streaming import period_jobs as PJ
from tests.support import assert_same_rows, data_dir, run_sql

POSITION = ["kafka_partition", "kafka_offset"]
DRIFT = {"temperature": 2e-6, "humidity": 2e-6}
CASES = [
    (PJ.stream_daily_climate_record, PJ.STREAM_DAILY_CLIMATE_RECORD_SQL, ["day", "type_id", "measure"], None),
    (PJ.stream_device_alarms, PJ.STREAM_DEVICE_ALARMS_SQL, ["day", "device_id", "alarm_no"], None),
    (PJ.stream_result_overview, PJ.STREAM_RESULT_OVERVIEW_SQL, ["period_start", "type_name"], None),
    (PJ.calibrated_readings, PJ.CALIBRATED_READINGS_SQL, POSITION, DRIFT),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql, key, tol):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), run_sql(d, sql), key, abs_tol_cols=tol)


def test_means_and_quantiles_are_exact(spark):
    groups = {
        1: [0.1] * 10 + [0.2, 0.3],
        2: [1e16, 1.0, -1e16, 1.0],
        3: [5e-324, 1e-310, -5e-324],
        4: [1.7e308, 1.7e308, -3.5, 2.0**1023],
        5: [0.0, -0.0],
        6: [float(i) / 7 for i in range(1001)],
        7: [None, 2.5],
        8: [None],
    }
    rows = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g int, v double")
    found = {r.g: r for r in exact_distribution(rows.repartition(5), ["g"], "v", {"low": 5, "high": 95}).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5, 6, 7]
    for g, row in found.items():
        values = sorted(v for v in groups[g] if v is not None)
        n = len(values)
        mid = (Fraction(values[(n - 1) // 2]) + Fraction(values[n // 2])) / 2
        assert (row.n_values, row.mean, row.median) == (n, float(sum(map(Fraction, values)) / n), float(mid))
        for name, percent in (("low", 5), ("high", 95)):
            assert getattr(row, name) == next(v for v in values if sum(w <= v for w in values) * 100 >= percent * n)
