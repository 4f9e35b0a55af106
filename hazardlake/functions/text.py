"""Text helpers: region names and the publisher's number text.

Arguments are column names or SQL expressions; each function returns one
Column built from SQL text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space as Python's str.strip() sees it:
# Unicode White_Space plus the separators U+001C..U+001F.
_EDGE_SPACE = r"^[\\p{IsWhite_Space}\\x{1C}-\\x{1F}]+|[\\p{IsWhite_Space}\\x{1C}-\\x{1F}]+$"

# Java's scientific double text, e.g. -1.25E-5: sign, first digit, rest, exponent.
_JAVA_SCI = r"^(-?)(\\d)\\.(\\d+)E(-?\\d+)$"


def region_of_sql(place: str) -> str:
    return (f"CASE WHEN {place} IS NULL OR NOT contains({place}, ',') THEN 'Unknown' "
            f"ELSE regexp_replace(substring_index({place}, ',', -1), '{_EDGE_SPACE}', '') END")


def region_of(place: str) -> Column:
    """Text after the last comma of a place, white space stripped.

    A null place or one without a comma gives `Unknown`; a trailing comma
    gives the empty string. Case and accents are kept.
    """
    return F.expr(region_of_sql(place))


def py_float_text_sql(x: str) -> str:
    s = f"CAST(CAST({x} AS DOUBLE) AS STRING)"
    sign = f"regexp_extract({s}, '{_JAVA_SCI}', 1)"
    digits = (f"concat(regexp_extract({s}, '{_JAVA_SCI}', 2), "
              f"regexp_replace(regexp_extract({s}, '{_JAVA_SCI}', 3), '0+$', ''))")
    exp = f"try_cast(regexp_extract({s}, '{_JAVA_SCI}', 4) AS INT)"
    # Only scientific text takes the regex path; the lambda keeps its pieces
    # computed once per row.
    rewrite = f"""aggregate(array(named_struct('sign', {sign}, 'd', {digits}, 'e', {exp})),
      CAST(NULL AS STRING),
      (acc, v) -> CASE
        WHEN v.e >= -4 AND v.e < 0 THEN concat(v.sign, '0.', repeat('0', -v.e - 1), v.d)
        WHEN v.e >= 0 AND v.e < 16 AND length(v.d) <= v.e + 1 THEN concat(v.sign, rpad(v.d, v.e + 1, '0'), '.0')
        WHEN v.e >= 0 AND v.e < 16 THEN concat(v.sign, substr(v.d, 1, v.e + 1), '.', substr(v.d, v.e + 2))
        ELSE concat(v.sign, substr(v.d, 1, 1), CASE WHEN length(v.d) > 1 THEN concat('.', substr(v.d, 2)) ELSE '' END,
                    'e', CASE WHEN v.e < 0 THEN '-' ELSE '+' END, lpad(CAST(abs(v.e) AS STRING), 2, '0'))
      END)"""
    return f"""CASE WHEN {x} IS NULL OR isnan(CAST({x} AS DOUBLE)) THEN 'nan'
      WHEN {s} = 'Infinity' THEN 'inf'
      WHEN {s} = '-Infinity' THEN '-inf'
      WHEN NOT contains({s}, 'E') THEN {s}
      ELSE {rewrite} END"""


def py_float_text(x: str) -> Column:
    """A double as shortest round-trip decimal text in Python's repr style.

    12.0 stays `12.0`, 0.0001 is `0.0001`, 1e-05 is `1e-05`, 1e16 is `1e+16`;
    null and NaN give `nan`, infinities `inf` / `-inf`. Java writes plain
    decimals for magnitudes in [1e-3, 1e7), which Python writes the same way;
    outside that range the Java scientific form is rewritten.
    """
    return F.expr(py_float_text_sql(x))
