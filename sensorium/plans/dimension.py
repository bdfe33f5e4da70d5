"""Dimension setup jobs: checking staged rows, merging them, replaying the merge by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.operators import dimension as D
from sensorium.session import fresh_run_dir
from sensorium.sources import tables


def device_type_load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged dimension rows breaking the dimension's constraints, one row per (load, rule)."""
    return D.load_violations(tables.device_type_loads(spark, data_dir))


def merged_device_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension after merging every valid staged row insert-if-absent (not written)."""
    return D.merge_insert_if_absent(tables.device_types(spark, data_dir), tables.device_type_loads(spark, data_dir))


def device_types_init(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dimension setup job: create the table if absent, set aside invalid rows, merge, write.

    The stored dimension is ``<data_dir>/device_types.parquet`` (created empty
    under ``out_dir`` if the folder has none); rejected staged rows go to
    ``<out_dir>/rejected_loads`` and the merged dimension to
    ``<out_dir>/device_types``, which is returned.
    """
    out = out_dir or fresh_run_dir(spark, "device-types-init")
    stored = tables.table_path(data_dir, tables.DEVICE_TYPES)
    if D.is_absent(spark, stored):
        stored = f"{out}/device_types_stored"
    return D.init_dimension(
        spark,
        stored,
        tables.device_type_loads(spark, data_dir),
        f"{out}/device_types",
        f"{out}/rejected_loads",
    )


def device_types_merge_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dimension after each load batch, with the batch that added each id."""
    return D.merge_by_batch(tables.device_types(spark, data_dir), tables.device_type_loads(spark, data_dir))


# Reference statements (DuckDB) for the jobs above; see sensorium.plans.reference_sql.
DEVICE_TYPE_LOAD_VIOLATIONS_SQL = """
WITH l AS (SELECT *, count(*) OVER (PARTITION BY id) AS n_id FROM device_type_loads)
SELECT load_id, 'id_null' AS rule, id, type_name FROM l WHERE id IS NULL
UNION ALL SELECT load_id, 'name_null', id, type_name FROM l WHERE type_name IS NULL
UNION ALL SELECT load_id, 'name_too_long', id, type_name FROM l WHERE length(type_name) > 100
UNION ALL SELECT load_id, 'id_repeated', id, type_name FROM l WHERE id IS NOT NULL AND n_id > 1
"""

DEVICE_TYPES_INIT_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, load_id) AS rn
  FROM device_type_loads
  WHERE id IS NOT NULL AND type_name IS NOT NULL AND length(type_name) <= 100
    AND id NOT IN (SELECT id FROM device_types)
)
SELECT CAST(id AS BIGINT) AS id, type_name FROM device_types
UNION ALL
SELECT CAST(id AS BIGINT), type_name FROM v WHERE rn = 1
"""

DEVICE_TYPES_MERGE_BY_BATCH_SQL = """
WITH b AS (SELECT DISTINCT batch FROM device_type_loads),
v AS (
  SELECT * FROM device_type_loads
  WHERE id IS NOT NULL AND type_name IS NOT NULL AND length(type_name) <= 100
    AND id NOT IN (SELECT id FROM device_types)
),
c AS (
  SELECT b.batch AS after_batch, v.*,
         row_number() OVER (PARTITION BY b.batch, v.id ORDER BY v.loaded_at, v.load_id) AS rn
  FROM b JOIN v ON v.batch <= b.batch
)
SELECT b.batch, CAST(d.id AS BIGINT) AS id, d.type_name, CAST(NULL AS VARCHAR) AS added_by
FROM b, device_types d
UNION ALL
SELECT after_batch, CAST(id AS BIGINT), type_name, batch FROM c WHERE rn = 1
"""
