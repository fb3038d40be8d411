"""String helpers that stay inside Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double with at least one fractional
    digit and no exponent (150.0, 0.05, 0.0001, 10000000.0); 'None' for null."""
    s = x.cast("string")
    sci = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", 0) != ""
    sign = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", 1)
    digits = F.concat(F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", 2),
                      F.regexp_replace(F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", 3), "0+$", ""))
    exp = F.regexp_extract(s, r"^(-?)(\d)\.(\d+)E(-?\d+)$", 4).cast("int")
    point = exp + 1
    n = F.length(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    large = F.concat(digits, F.repeat(F.lit("0"), F.greatest(point - n, F.lit(0))), F.lit(".0"))
    mid = F.concat(F.substring(digits, 1, 1 << 20).substr(F.lit(1), point), F.lit("."),
                   digits.substr(point + 1, F.lit(1 << 20)))
    expanded = F.concat(sign, F.when(point <= 0, small).when(point >= n, large).otherwise(mid))
    return F.when(x.isNull(), F.lit("None")).when(sci, expanded).otherwise(s)
