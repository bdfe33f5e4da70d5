"""Column-level functions: time arithmetic, rounding, labels and JSON field parsing.

All are built from ``pyspark.sql.functions`` so they run in the JVM inside
whole-stage code generation; none depends on the session time zone.
"""
