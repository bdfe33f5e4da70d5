"""Jobs as plans: each function takes a session and a data folder and returns a DataFrame.

A data folder holds the stored topics and tables (see :mod:`sensorium.sources.tables`).
Nothing runs until the caller acts on the result, except where a job needs a
small, size-checked lookup to choose its plan.
"""
