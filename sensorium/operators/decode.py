"""Decoding message values: the event topic's readings and the result topic's summaries.

A value is usable when it is one JSON object. Values that are not (NULL, empty,
truncated, free text, arrays) are flagged with ``ok = false`` and their fields
are NULL, so a job never fails on them unless it asks to (:func:`require_objects`).
Inside an object, each field is decoded on its own: a missing, mistyped or
out-of-range field becomes NULL and the other fields keep their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorium.functions.json_fields import (
    decimal_from_text,
    integer_from_text,
    json_kind,
    variant_field,
    variant_text,
)
from sensorium.schemas import EVENT_FIELDS, RESULT_FIELDS

# Field that marks the end of a value while it is parsed; chosen so that no
# message field can collide with it.
END_MARK = "__sensorium_end__"
_RAW_EVENT = "ARRAY<STRUCT<" + ", ".join(f"{f}: STRING" for f in (*EVENT_FIELDS, END_MARK)) + ">>"
_INTEGER_FIELDS = {"device_id": "int", "type_id": "int", "event_time": "bigint"}
_DECIMAL_FIELDS = ("temperature", "humidity")
_PLAIN_EVENT = "ARRAY<STRUCT<" + ", ".join(f"{f}: {_INTEGER_FIELDS.get(f, 'double')}" for f in EVENT_FIELDS) + f", {END_MARK}: INT>>"


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` meeting ``condition``, evaluated where ``df`` computes its columns.

    Written as zero or one generated row per input row rather than as a filter:
    the optimizer pushes a plain filter below projections and repartitions, so a
    condition on decoded fields would parse each value a second time, and below
    a repartition in the scan's few tasks.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.inline(F.when(condition, F.array(row))))


def _up_to_end_mark(value: Column, schema: str) -> Column:
    """The value parsed as the first of two array elements, the second of which marks its end."""
    framed = F.concat(F.lit("["), value, F.lit(f',{{"{END_MARK}":1}}]'))
    return F.from_json(framed, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def raw_event_fields(value: Column) -> Column:
    """The text of each event field, NULL unless the value is exactly one JSON object.

    A JSON parser stops after the first object and ignores what follows. The value
    is therefore parsed as the first of two array elements, the second of which
    marks the end: anything but one object before it breaks the array.
    """
    both = _up_to_end_mark(value, _RAW_EVENT)
    return F.when((F.size(both) == 2) & F.get(both, F.lit(0)).isNotNull() & (F.get(both, F.lit(1))[END_MARK] == "1"), F.get(both, F.lit(0)))


def parse_single_json(records: DataFrame, value: Column) -> Column:
    """The value as a VARIANT, NULL unless it is exactly one JSON value; of repeated keys the last counts."""
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    elements = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    single = F.try_variant_get(elements, "$[1]", "variant").isNull()
    return F.when(single, F.try_variant_get(elements, "$[0]", "variant"))


def _plain_event(parsed: str) -> Column:
    """The event in a column parsed as ``_PLAIN_EVENT`` if all five fields are usable numbers, else NULL.

    Zero is left to the text, which tells -0 from 0.
    """
    event, end = F.get(parsed, F.lit(0)), F.get(parsed, F.lit(1))
    plain = (F.size(parsed) == 2) & (end[END_MARK] == 1)
    for name in _INTEGER_FIELDS:
        plain = plain & event[name].isNotNull()
    for name in _DECIMAL_FIELDS:
        plain = plain & (F.abs(event[name]) > 0) & (F.abs(event[name]) < float("inf"))
    return F.when(plain, event)


def _decoded(records: DataFrame, keep: list[str], value_col: str) -> DataFrame:
    """The columns ``keep`` of ``records`` plus ``ok`` and the five typed reading fields.

    Most messages carry five plain numbers, which the parser itself converts. Only
    the others are parsed again into their fields' text, for the rules of the contract.
    """
    parsed = records.select(*keep, F.col(value_col).alias("_value"), _up_to_end_mark(F.col(value_col), _PLAIN_EVENT).alias("_parsed"))
    plain = parsed.select(*keep, "_value", _plain_event("_parsed").alias("_plain"))
    rest = F.when(F.col("_plain").isNull(), F.col("_value"))
    both = plain.select(*keep, "_plain", raw_event_fields(rest).alias("_raw"))
    is_plain, raw = F.col("_plain").isNotNull(), F.col("_raw")
    cols = []
    for name in EVENT_FIELDS:
        text = raw[name]
        v = integer_from_text(text, _INTEGER_FIELDS[name]) if name in _INTEGER_FIELDS else decimal_from_text(text)
        cols.append(F.when(is_plain, F.col("_plain")[name]).when(raw.isNotNull(), v).alias(name))
    return both.select(*keep, (is_plain | raw.isNotNull()).alias("ok"), *cols)


def with_decoded_events(records: DataFrame, value_col: str = "value") -> DataFrame:
    """``records`` plus ``ok`` and the five typed reading fields decoded from ``value_col``.

    Filter on ``ok`` with :func:`readings`, which parses each value only once.
    """
    return _decoded(records, records.columns, value_col)


def decode_sensor_messages(records: DataFrame) -> DataFrame:
    """One row per record: its position, ``ok`` and the five decoded fields."""
    decoded = with_decoded_events(records.select("kafka_partition", "kafka_offset", "value"))
    return decoded.select("kafka_partition", "kafka_offset", "ok", *EVENT_FIELDS)


def readings(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decoded readings: the records whose value is one JSON object, repeats kept.

    Columns: kafka_partition, kafka_offset, ``extra`` record columns, the five fields.

    The filter does not make the value be parsed again (see :func:`rows_where`).
    """
    decoded = _decoded(records, ["kafka_partition", "kafka_offset", *extra], "value")
    return rows_where(decoded, F.col("ok")).drop("ok")


def objects_only(records: DataFrame, value_col: str = "value") -> DataFrame:
    """The records whose value is one JSON object, with their own columns only."""
    staged = records.select("*", raw_event_fields(F.col(value_col)).alias("_raw"))
    return rows_where(staged, F.col("_raw").isNotNull()).drop("_raw")


def require_objects(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Decoded records, failing the run on the first value that is not one JSON object.

    The check runs on the executors as part of the scan (``raise_error``) and
    decides whether a row exists, so it runs whichever columns are read; no row
    is written by a run that meets such a value.
    """
    decoded = with_decoded_events(records, value_col)
    message = F.concat(
        F.lit("value is not one JSON object at partition "),
        F.col("kafka_partition").cast("string"),
        F.lit(" offset "),
        F.col("kafka_offset").cast("string"),
    )
    return rows_where(decoded, F.when(F.col("ok"), True).otherwise(F.raise_error(message).cast("boolean")))


def quarantine_reason(value: Column, parsed: Column) -> Column:
    """Why a value is not one JSON object: null, empty, not_object or malformed.

    Only meaningful for values whose ``ok`` is false; ``parsed`` is :func:`parse_single_json` of the value.
    """
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(value.rlike(r"^\s*$"), F.lit("empty"))
        .when(parsed.isNotNull(), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )


def quarantined(records: DataFrame) -> DataFrame:
    """The records whose value is not one JSON object, with the reason, value and kafka_ts kept."""
    decoded = with_decoded_events(records.select("kafka_partition", "kafka_offset", "kafka_ts", "value"))
    return rows_where(decoded, ~F.col("ok")).select(
        "kafka_partition",
        "kafka_offset",
        "kafka_ts",
        quarantine_reason(F.col("value"), parse_single_json(records, F.col("value"))).alias("reason"),
        "value",
    )


def field_kinds(records: DataFrame) -> DataFrame:
    """Per ok record and event field, how the field is carried and whether it decoded.

    Adds ``<field>_kind`` (missing, null, integer, number, string, other) next to
    the decoded fields; kinds come from the value parsed as a VARIANT.
    """
    decoded = rows_where(with_decoded_events(records.select("kafka_partition", "kafka_offset", "value")), F.col("ok"))
    v = parse_single_json(records, F.col("value"))
    staged = decoded.select("*", v.alias("_v"))
    kinds = [json_kind(variant_field("_v", name)).alias(f"{name}_kind") for name in EVENT_FIELDS]
    return staged.select("kafka_partition", "kafka_offset", *EVENT_FIELDS, *kinds)


def field_report(records: DataFrame) -> DataFrame:
    """Per event field, counts of ok records carrying it valid, quoted, null, missing or bad.

    One aggregation over all records (partial sums, one tiny shuffle), then the
    five fields are unpivoted into rows.
    """
    kinds = field_kinds(records)
    aggs = []
    for name in EVENT_FIELDS:
        kind, val = F.col(f"{name}_kind"), F.col(name)
        cases = {
            "n_valid": kind.isin("integer", "number") & val.isNotNull(),
            "n_quoted": (kind == "string") & val.isNotNull(),
            "n_null": kind == "null",
            "n_missing": kind == "missing",
        }
        cases["n_bad"] = ~(cases["n_valid"] | cases["n_quoted"] | cases["n_null"] | cases["n_missing"])
        for metric, cond in cases.items():
            aggs.append(F.count(F.when(cond, 1)).alias(f"{name}__{metric}"))
    totals = kinds.agg(*aggs)
    metrics = ("n_valid", "n_quoted", "n_null", "n_missing", "n_bad")
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("field"), *[F.col(f"{name}__{m}").alias(m) for m in metrics])
            for name in EVENT_FIELDS
        ]
    )
    return totals.select(F.inline(rows))


def decode_result_values(records: DataFrame, value_col: str = "value") -> DataFrame:
    """``records`` plus ``ok`` and the four published result fields.

    String fields accept only JSON strings, number fields only JSON numbers;
    anything else is NULL. Numbers are read from their exact digits.
    """
    v = parse_single_json(records, F.col(value_col))
    staged = records.select("*", v.alias("_v"))
    ok = F.col("_v").isNotNull() & F.schema_of_variant(F.col("_v")).startswith("OBJECT")
    out = []
    for name in RESULT_FIELDS:
        field = variant_field("_v", name)
        kind = json_kind(field)
        if name in ("window_time", "type_name"):
            val = F.when(kind == "string", variant_text(field))
        else:
            val = F.when(kind.isin("integer", "number"), variant_text(field).try_cast("double"))
        out.append(F.when(ok, val).alias(name))
    return staged.select(*[F.col(c) for c in records.columns], ok.alias("ok"), *out)


def decode_aggregate_messages(records: DataFrame) -> DataFrame:
    """One row per result-topic record: position, kafka_ts, ``ok`` and the four fields."""
    decoded = decode_result_values(records.select("kafka_partition", "kafka_offset", "kafka_ts", "value"))
    return decoded.select("kafka_partition", "kafka_offset", "kafka_ts", "ok", *RESULT_FIELDS)
