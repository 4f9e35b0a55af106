"""Threshold alerts on the decoded topic streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quake_alerts(decoded: DataFrame, min_mag: float = 3.5) -> DataFrame:
    """Records with magnitude strictly above `min_mag`; NaN counts as above."""
    return decoded.where(F.col("magnitude") > F.lit(min_mag))


def fire_alerts(decoded: DataFrame, level: str = "nominal") -> DataFrame:
    """Records whose confidence equals `level` exactly (case and blanks matter)."""
    return decoded.where(F.col("confidence") == F.lit(level))


# Confidence classes of the fire detection products: VIIRS writes a code,
# MODIS a percentage (low below 30, nominal 30 to 79, high 80 and above).
VIIRS_CONFIDENCE_CODES = {"l": "low", "n": "nominal", "h": "high"}
MODIS_NOMINAL_FROM = 30
MODIS_HIGH_FROM = 80


def confidence_level(confidence: str = "confidence") -> F.Column:
    """`low`, `nominal` or `high` from a VIIRS code or a MODIS percentage."""
    codes = " ".join(f"WHEN lower(trim({confidence})) = '{k}' THEN '{v}'" for k, v in VIIRS_CONFIDENCE_CODES.items())
    pct = f"try_cast(trim({confidence}) AS DOUBLE)"
    return F.expr(f"CASE {codes} WHEN lower(trim({confidence})) IN ('low', 'nominal', 'high') "
                  f"THEN lower(trim({confidence})) "
                  f"WHEN {pct} >= {MODIS_HIGH_FROM} AND {pct} <= 100 THEN 'high' "
                  f"WHEN {pct} >= {MODIS_NOMINAL_FROM} AND {pct} < {MODIS_HIGH_FROM} THEN 'nominal' "
                  f"WHEN {pct} >= 0 AND {pct} < {MODIS_NOMINAL_FROM} THEN 'low' END")


def fire_level_alerts(decoded: DataFrame, level: str = "nominal") -> DataFrame:
    """Records whose confidence class equals `level`, with the class attached."""
    return decoded.withColumn("confidence_level", confidence_level()).where(F.col("confidence_level") == level)
