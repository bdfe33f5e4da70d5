"""Opt-in audit of event-topic records against the event contract.

The contract: one JSON object with exactly the five fields; ``type_id`` a JSON
integer naming a known device type; ``event_time`` a JSON integer;
``temperature`` a JSON number from 15 to 35 and ``humidity`` one from 20 to 90,
inclusive. Quoted numbers, JSON nulls and missing fields break their rule.
The audit only reports; it filters nothing from other jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.functions.json_fields import json_kind, variant_field, variant_text
from sensorium.operators.decode import parse_single_json, raw_event_fields
from sensorium.operators.enrich import prepare_lookup
from sensorium.schemas import EVENT_FIELDS

# Contract rules in reporting order.
RULES = ("json", "fields", "type_id", "event_time", "temperature", "humidity")
# Inclusive ranges of the two measures.
TEMPERATURE_RANGE = (15.0, 35.0)
HUMIDITY_RANGE = (20.0, 90.0)


def contract_violations(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every record with its list of broken rules (possibly empty), in rule order.

    Columns: kafka_partition, kafka_offset, violations ARRAY<STRING>. Field kinds
    come from the value parsed as a VARIANT; known type ids from the small
    dimension, broadcast.
    """
    raw = raw_event_fields(F.col("value"))
    staged = records.select(
        "kafka_partition",
        "kafka_offset",
        "value",
        raw.isNotNull().alias("_ok"),
        raw["event_time"].alias("_time_text"),
    ).select("*", F.when(F.col("_ok"), parse_single_json(records, F.col("value"))).alias("_v"))
    kinds = {name: json_kind(variant_field("_v", name)) for name in EVENT_FIELDS}
    numbers = {
        name: F.when(kinds[name].isin("integer", "number"), variant_text(variant_field("_v", name)).try_cast("double"))
        for name in ("temperature", "humidity")
    }
    type_id = F.when(kinds["type_id"] == "integer", variant_text(variant_field("_v", "type_id")).try_cast("bigint"))
    typed = staged.select(
        "kafka_partition",
        "kafka_offset",
        "_ok",
        F.array_sort(F.json_object_keys("value")).alias("_keys"),
        type_id.alias("_type_id"),
        # By its digits, since an integer beyond BIGINT is parsed as a decimal.
        (kinds["event_time"].isin("integer", "number") & F.col("_time_text").rlike(r"^-?[0-9]+\z")).alias("_time_ok"),
        numbers["temperature"].alias("_t"),
        numbers["humidity"].alias("_h"),
    )
    ids = prepare_lookup(dimension).select(F.col("id").cast("bigint").alias("_known"))
    checked = typed.join(ids, typed["_type_id"] == ids["_known"], "left")
    expected_keys = F.array(*[F.lit(k) for k in sorted(EVENT_FIELDS)])

    def outside(col, bounds):
        lo, hi = bounds
        return F.col(col).isNull() | (F.col(col) < lo) | (F.col(col) > hi)

    rules = F.array_compact(
        F.array(
            F.when(~F.col("_ok"), F.lit("json")),
            F.when(F.col("_ok") & ~F.coalesce(F.col("_keys") == expected_keys, F.lit(False)), F.lit("fields")),
            F.when(F.col("_ok") & F.col("_known").isNull(), F.lit("type_id")),
            F.when(F.col("_ok") & ~F.col("_time_ok"), F.lit("event_time")),
            F.when(F.col("_ok") & outside("_t", TEMPERATURE_RANGE), F.lit("temperature")),
            F.when(F.col("_ok") & outside("_h", HUMIDITY_RANGE), F.lit("humidity")),
        )
    )
    return checked.select("kafka_partition", "kafka_offset", rules.alias("violations"))


def contract_audit(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per record breaking at least one rule, with the broken rules in order."""
    return contract_violations(records, dimension).where(F.size("violations") > 0)


def violation_counts(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Records breaking each rule (all six rules, zero included): rule, n_records.

    One aggregation of six conditional counts, then unpivoted into rows.
    """
    v = contract_violations(records, dimension)
    totals = v.agg(*[F.count(F.when(F.array_contains("violations", r), 1)).alias(r) for r in RULES])
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("n_records")) for r in RULES])
    return totals.select(F.inline(rows))
