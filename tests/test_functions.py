"""Column functions on hand-made edge cases."""

from __future__ import annotations

from datetime import datetime

from hazardlake.functions import (fire_acq_datetime, iso_from_epoch_millis, iso_instant, py_float_text,
                                  region_of, utc_date, utc_minute)
from hazardlake.operators.dashboard import nice_step


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_region_of_edge_cases(spark):
    places = ["a, b, Chile", "Fiji region", None, "a,", "x, \tCA \t", "12 km N of Kalo, ca", "y, Méx　"]
    got = [r[0] for r in one_col(spark, places, "p string").select(region_of("p")).collect()]
    assert got == ["Chile", "Unknown", "Unknown", "", "CA", "ca", "Méx"]


def test_epoch_text_matches_python_isoformat(spark):
    from datetime import timezone
    ms = [1704067752419, 1704067752000, 1703250427764, 1, 999]
    got = [r[0] for r in one_col(spark, ms, "t long").select(iso_from_epoch_millis("t")).collect()]
    want = [datetime.fromtimestamp(t / 1000, tz=timezone.utc).isoformat() for t in ms]
    assert got == want
    nulls = one_col(spark, [0, None], "t long").select(iso_from_epoch_millis("t")).collect()
    assert [r[0] for r in nulls] == [None, None]


def test_iso_instant_reads_both_forms(spark):
    texts = ["2024-01-01T00:09:12.419000+00:00", "2024-01-01T00:09:12+00:00", "2024-01-01 00:09:12", None]
    got = [r[0] for r in one_col(spark, texts, "s string").select(iso_instant("s")).collect()]
    assert got == [datetime(2024, 1, 1, 0, 9, 12, 419000), datetime(2024, 1, 1, 0, 9, 12), None, None]


def test_acquisition_time(spark):
    rows = [("2024-01-05", 5), ("2024-01-05", 2460), ("2024-01-05", 1275), ("2024/01/05", 5),
            ("2024-02-30", 1), ("2024-01-05", 2359), ("2024-01-05", -1), ("2024-01-05", 10000)]
    df = spark.createDataFrame(rows, "d string, t int")
    got = [r[0] for r in df.select(fire_acq_datetime("d", "t")).collect()]
    assert got == [datetime(2024, 1, 5, 0, 5), None, None, None, None, datetime(2024, 1, 5, 23, 59), None, None]


def test_number_text_is_python_repr(spark):
    values = [12.0, 0.0001, 1e-05, 5.97531, -179.9, 0.0, 123456789.123, 1e16, 1.5e-7, 10000000.0, 0.000999]
    got = [r[0] for r in one_col(spark, values, "x double").select(py_float_text("x")).collect()]
    assert got == [repr(v) for v in values]
    odd = [r[0] for r in one_col(spark, [None, float("nan")], "x double").select(py_float_text("x")).collect()]
    assert odd == ["nan", "nan"]


def test_utc_day_and_minute(spark):
    df = one_col(spark, [datetime(2024, 1, 30, 23, 59, 59, 999999)], "t timestamp")
    r = df.select(utc_date("t"), utc_minute("t")).first()
    assert r[0].isoformat() == "2024-01-30" and r[1] == datetime(2024, 1, 30, 23, 59)


def test_nice_step():
    assert nice_step(0.0, 700.0, 30) == 50.0
    assert nice_step(-3.5, 30.0, 30) == 2.0
    assert nice_step(0.1, 0.35, 30) == 0.01


def test_iso_instant_rejects_other_fractions(spark):
    texts = ["2024-01-30T12:00:00.123+00:00", "2024-01-30T12:00:00.1234567+00:00", "2024-01-30T12:00:00Z",
             "2024-01-30T12:00:00.000001Z"]
    got = [r[0] for r in one_col(spark, texts, "s string").select(iso_instant("s")).collect()]
    assert got == [None, None, datetime(2024, 1, 30, 12), datetime(2024, 1, 30, 12, 0, 0, 1)]
