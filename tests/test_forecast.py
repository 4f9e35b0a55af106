"""Hotspot forecast: cells ranked on early quakes hold the later ones.

Quakes up to the 70th time percentile fit the forecast; the test checks the
share of later quakes that fall in the top tenth of ranked cells, against
the tenth a uniform guess would get.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hazardlake.operators.forecast import hotspot_forecast
from hazardlake.plans import jobs
from tests.conftest import DATA_ROOT


def _cells(df):
    return df.where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        F.floor(F.col("latitude") / 2.0).alias("cell_lat"), F.floor(F.col("longitude") / 2.0).alias("cell_lon"))


def held_out_share(spark, data_dir, rank, min_late_magnitude=None):
    quakes = jobs.first_valid_quakes(spark, data_dir).where("time IS NOT NULL AND time <> 0")
    split = quakes.approxQuantile("time", [0.7], 0.0)[0]
    early, late = quakes.where(F.col("time") <= split), quakes.where(F.col("time") > split)
    if min_late_magnitude is not None:
        late = late.where(F.col("magnitude") >= min_late_magnitude)
    fc = hotspot_forecast(early)
    top = fc.where(F.col(rank) <= max(1, fc.count() // 10)).select("cell_lat", "cell_lon")
    late_cells = _cells(late)
    return late_cells.join(top, ["cell_lat", "cell_lon"], "left_semi").count() / late_cells.count()


def test_hotspots_hold_later_quakes(spark, sf01):
    assert held_out_share(spark, sf01, "hotspot_rank") >= 0.3


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_risk_zones_hold_later_large_quakes(spark, scale):
    assert held_out_share(spark, f"{DATA_ROOT}/{scale}", "risk_rank", min_late_magnitude=4.5) >= 0.25


def test_forecast_columns_and_ranges(spark, sf01):
    fc = jobs.seismic_hotspot_forecast(spark, sf01)
    r = fc.agg(F.min("probability"), F.max("probability"), F.count("*"), F.countDistinct("risk_rank"),
               F.countDistinct("hotspot_rank")).first()
    assert 0.0 <= r[0] <= r[1] <= 1.0 and r[2] == r[3] == r[4]
