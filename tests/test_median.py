"""Exact medians on every route (percentile, ranked, mixed) against a brute-force median."""

import statistics

import pytest

from sensorium.operators import median as M


def rows_in():
    rows = []
    # Group 1: many distinct values, an even count, repeats.
    rows += [(1, float(v), float(v % 7)) for v in range(40)]
    rows += [(1, 3.0, 3.0)] * 5
    # Group 2: odd count with NULL measures mixed in.
    rows += [(2, 10.5, None), (2, None, 1.25), (2, 11.5, 2.5), (2, 12.0, 2.5), (2, None, None)]
    # Group 3: every measure NULL; group 4: a single reading; NULL key.
    rows += [(3, None, None), (3, None, None)]
    rows += [(4, -127.0, 104.5)]
    rows += [(None, 1.0, 2.0), (None, 3.0, 4.0)]
    return rows


def expected(rows):
    out = {}
    for key in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == key]
        temps = [r[1] for r in group if r[1] is not None]
        hums = [r[2] for r in group if r[2] is not None]
        out[key] = (
            len(group),
            len(temps),
            len(hums),
            sum(temps) / len(temps) if temps else None,
            statistics.median(hums) if hums else None,
            statistics.median(temps) if temps else None,
        )
    return out


def close(a, b):
    return a == b or (a is not None and b is not None and abs(a - b) < 1e-9)


@pytest.mark.parametrize(
    "strategy,max_distinct", [("auto", 1_000_000), ("auto", 10), ("auto", 0), ("grouped", 0), ("ranked", 0)]
)
def test_mean_and_median_routes(spark, strategy, max_distinct):
    rows = rows_in()
    df = spark.createDataFrame(rows, "k int, temperature double, humidity double")
    got = M.mean_and_median(df, ["k"], "temperature", "humidity", strategy, max_distinct).collect()
    want = expected(rows)
    assert len(got) == len(want)
    for r in got:
        n, n_t, n_h, mean_t, med_h, _ = want[r["k"]]
        assert (r["n_readings"], r["n_temperature"], r["n_humidity"]) == (n, n_t, n_h)
        assert close(r["mean_temperature"], mean_t)
        assert close(r["median_humidity"], med_h)


def test_large_group_detection(spark):
    rows = rows_in()
    df = spark.createDataFrame(rows, "k int, temperature double, humidity double")
    counts = df.groupBy("k", "humidity").count()
    assert M.large_groups(counts, ["k"], 0, 0) is M.ALL_LARGE
    assert M.large_groups(counts, ["k"], 1_000) is None
    # Only group 1 has more than five distinct humidity values.
    assert [r["k"] for r in M.large_groups(counts, ["k"], 5).collect()] == [1]


@pytest.mark.parametrize("strategy,max_distinct", [("auto", 1_000_000), ("auto", 3), ("ranked", 0)])
def test_exact_medians_routes(spark, strategy, max_distinct):
    rows = rows_in()
    df = spark.createDataFrame(rows, "k int, temperature double, humidity double")
    got = M.exact_medians(df, ["k"], ["humidity", "temperature"], strategy, max_distinct).collect()
    want = expected(rows)
    assert len(got) == len(want)
    for r in got:
        n, _, _, _, med_h, med_t = want[r["k"]]
        assert r["n_readings"] == n
        assert close(r["median_humidity"], med_h)
        assert close(r["median_temperature"], med_t)


@pytest.mark.parametrize("max_rows", [1_000_000, 5, 0])
def test_small_groups_have_the_same_medians(spark, max_rows):
    rows = rows_in()
    df = spark.createDataFrame(rows, "k int, temperature double, humidity double")
    got = M.medians_of_small_groups(df, ["k"], ["humidity", "temperature"], max_rows).collect()
    want = expected(rows)
    assert len(got) == len(want)
    for r in got:
        n, _, _, _, med_h, med_t = want[r["k"]]
        assert r["n_readings"] == n
        assert close(r["median_humidity"], med_h)
        assert close(r["median_temperature"], med_t)
