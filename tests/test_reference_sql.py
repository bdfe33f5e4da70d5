"""Each job against its reference SQL statement, on the smallest folder and on the odd copy."""

import pytest

from sensorium.plans import devices as DV
from sensorium.plans import dimension as DM
from sensorium.plans import lateness as LT
from sensorium.plans import quality as QA
from sensorium.plans import readings as RD
from sensorium.plans import results as RS
from sensorium.plans import summaries as SM
from tests.support import assert_same_rows, data_dir, run_sql

ROUNDED = {"avg_temperature": 0.01}

CASES = [
    (SM.minute_type_summary_batch, SM.MINUTE_TYPE_SUMMARY_SQL, ["window_start", "type_id"], ROUNDED),
    (SM.minute_type_summary_zoned, SM.MINUTE_TYPE_SUMMARY_ZONED_SQL, ["window_start", "type_id"], ROUNDED),
    (SM.hourly_type_summary, SM.HOURLY_TYPE_SUMMARY_SQL, ["window_start", "type_id"], ROUNDED),
    (SM.daily_type_summary, SM.DAILY_TYPE_SUMMARY_SQL, ["window_start", "type_id"], ROUNDED),
    (SM.minute_device_summary, SM.MINUTE_DEVICE_SUMMARY_SQL, ["window_start", "device_id"], ROUNDED),
    (SM.hourly_device_summary, SM.HOURLY_DEVICE_SUMMARY_SQL, ["window_start", "device_id"], ROUNDED),
    (SM.minute_type_counts, SM.MINUTE_TYPE_COUNTS_SQL, ["window_start", "type_id"], None),
    (SM.window_reading_lists, SM.WINDOW_READING_LISTS_SQL, ["window_start", "type_id"], None),
    (SM.daily_type_mean, SM.DAILY_TYPE_MEAN_SQL, ["day", "type_id"], None),
    (SM.daily_type_median, SM.DAILY_TYPE_MEDIAN_SQL, ["day", "type_id"], None),
    (SM.overall_type_median, SM.OVERALL_TYPE_MEDIAN_SQL, ["type_id"], None),
    (RD.decode_sensor_messages, RD.DECODE_SENSOR_MESSAGES_SQL, ["kafka_partition", "kafka_offset"], None),
    (RD.sensor_message_quarantine, RD.SENSOR_MESSAGE_QUARANTINE_SQL, ["kafka_partition", "kafka_offset"], None),
    (RD.decode_field_report, RD.DECODE_FIELD_REPORT_SQL, ["field"], None),
    (RD.sensor_messages_from_position, RD.SENSOR_MESSAGES_FROM_POSITION_SQL, ["kafka_partition", "kafka_offset"], None),
    (RD.enriched_readings, RD.ENRICHED_READINGS_SQL, ["kafka_partition", "kafka_offset"], None),
    (RD.enriched_readings_sql, RD.ENRICHED_READINGS_SQL, ["kafka_partition", "kafka_offset"], None),
    (RD.enriched_after_merge, RD.ENRICHED_AFTER_MERGE_SQL, ["kafka_partition", "kafka_offset"], None),
    (RD.enriched_as_of_arrival, RD.ENRICHED_AS_OF_ARRIVAL_SQL, ["kafka_partition", "kafka_offset"], None),
    (SM.window_function_custom, SM.MINUTE_TYPE_SUMMARY_SQL, ["window_start", "type_id"], ROUNDED),
    (QA.event_contract_audit, QA.EVENT_CONTRACT_AUDIT_SQL, ["kafka_partition", "kafka_offset"], None),
    (QA.event_contract_violation_counts, QA.EVENT_CONTRACT_VIOLATION_COUNTS_SQL, ["rule"], None),
    (QA.type_coverage, QA.TYPE_COVERAGE_SQL, ["type_id"], None),
    (QA.unmatched_readings, QA.UNMATCHED_READINGS_SQL, ["type_id"], None),
    (QA.duplicate_sensor_messages, QA.DUPLICATE_SENSOR_MESSAGES_SQL, ["first_partition", "first_offset"], None),
    (QA.ingest_delay_summary, QA.INGEST_DELAY_SUMMARY_SQL, ["type_id", "day"], None),
    (RS.decode_aggregate_messages, RS.DECODE_AGGREGATE_MESSAGES_SQL, ["kafka_partition", "kafka_offset"], None),
    (RS.aggregate_window_start, RS.AGGREGATE_WINDOW_START_SQL, ["kafka_partition", "kafka_offset"], None),
    (RS.dedupe_aggregate_messages, RS.DEDUPE_AGGREGATE_MESSAGES_SQL, ["kafka_partition", "kafka_offset"], None),
    (RS.published_gaps, RS.PUBLISHED_GAPS_SQL, ["type_name", "gap_start"], None),
    (RS.published_aggregate_report, RS.PUBLISHED_AGGREGATE_REPORT_SQL, ["kafka_partition", "kafka_offset"], None),
    (DM.device_type_load_violations, DM.DEVICE_TYPE_LOAD_VIOLATIONS_SQL, ["load_id", "rule"], None),
    (DM.device_types_init, DM.DEVICE_TYPES_INIT_SQL, ["id"], None),
    (DM.device_types_merge_by_batch, DM.DEVICE_TYPES_MERGE_BY_BATCH_SQL, ["batch", "id"], None),
    (LT.late_readings, LT.LATE_READINGS_SQL, ["kafka_partition", "kafka_offset"], None),
    (LT.late_counts_by_window, LT.LATE_COUNTS_BY_WINDOW_SQL, ["window_start", "type_id"], None),
    (LT.watermark_progress, LT.WATERMARK_PROGRESS_SQL, ["arrival_minute"], None),
    (LT.minute_type_summary_arrival_order, LT.MINUTE_TYPE_SUMMARY_ARRIVAL_ORDER_SQL, ["window_start", "type_id"], ROUNDED),
    (LT.restated_late_minutes, LT.RESTATED_LATE_MINUTES_SQL, ["window_start", "type_id"], {**ROUNDED, "published_avg_temperature": 0.01}),
    (LT.message_accounting, LT.MESSAGE_ACCOUNTING_SQL, ["arrival_day", "outcome"], None),
    (DV.device_latest_status, DV.DEVICE_LATEST_STATUS_SQL, ["device_id"], None),
    (DV.sensor_drift_report, DV.SENSOR_DRIFT_REPORT_SQL, ["day", "type_id", "device_id"], {"temperature_drift": 1e-6, "humidity_drift": 1e-6}),
    (DV.device_register, DV.DEVICE_REGISTER_SQL, ["device_id"], None),
    (LT.watermark_delay_options, LT.WATERMARK_DELAY_OPTIONS_SQL, ["delay_ms"], None),
    (QA.falsified_minute_means, QA.FALSIFIED_MINUTE_MEANS_SQL, ["window_start", "type_id"], {**ROUNDED, "corrected_avg_temperature": 0.01}),
    (DV.sensor_reading_archive, DV.SENSOR_READING_ARCHIVE_SQL, ["kafka_partition", "kafka_offset"], None),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,key,tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, sql, key, tol):
    d = data_dir(folder)
    assert_same_rows(job(spark, d), run_sql(d, sql), key, abs_tol_cols=tol, max_abs_tol_rows=0.01)
