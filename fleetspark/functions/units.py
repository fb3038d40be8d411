"""Unit conversion as data: a small table joined on unit names.

Each unit has a dimension, a scale and an offset to that dimension's base unit;
converting is ``((v * s_from + o_from) - o_to) / s_to`` in one dimension.  The
same-unit case returns the value unchanged, so units outside the table (rpm,
min, count, units/h, kWh) still convert to themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unit aliases: written name -> canonical name.
UNIT_ALIASES = {
    "degC": "C", "degF": "F", "kelvin": "K", "amps": "A", "%": "percent",
    "KPa": "kPa", "Bar": "bar", "PSI": "psi",
}

# Canonical units: name -> (dimension, scale to base, offset to base).
UNITS = {
    "K": ("temperature", 1.0, 0.0),
    "C": ("temperature", 1.0, 273.15),
    "F": ("temperature", 5.0 / 9.0, 273.15 - 32.0 * 5.0 / 9.0),
    "Pa": ("pressure", 1.0, 0.0),
    "kPa": ("pressure", 1e3, 0.0),
    "MPa": ("pressure", 1e6, 0.0),
    "bar": ("pressure", 1e5, 0.0),
    "psi": ("pressure", 6894.757293168, 0.0),
    "A": ("current", 1.0, 0.0),
    "mA": ("current", 1e-3, 0.0),
    "W": ("power", 1.0, 0.0),
    "kW": ("power", 1e3, 0.0),
    "hp": ("power", 745.699872, 0.0),
    "Nm": ("torque", 1.0, 0.0),
    "lbf_ft": ("torque", 1.355818, 0.0),
    "mm_s": ("velocity", 1.0, 0.0),
    "in_s": ("velocity", 25.4, 0.0),
    "m3_h": ("flow", 1.0, 0.0),
    "L_min": ("flow", 0.06, 0.0),
    "gpm": ("flow", 0.2271247, 0.0),
    "mm": ("length", 1.0, 0.0),
    "in": ("length", 25.4, 0.0),
    "fraction": ("ratio", 1.0, 0.0),
    "percent": ("ratio", 0.01, 0.0),
}


def _alias_map() -> Column:
    return F.create_map(*[F.lit(x) for pair in UNIT_ALIASES.items() for x in pair])


def _unit_map() -> Column:
    """Canonical unit -> struct(dimension, scale, offset), a constant folded by Catalyst."""
    return F.create_map(*[x for u, (d, sc, o) in UNITS.items()
                          for x in (F.lit(u), F.struct(F.lit(d).alias("dimension"), F.lit(sc).alias("scale"),
                                                       F.lit(o).alias("offset")))])


def canonical_unit(unit: Column) -> Column:
    """Trimmed unit name with aliases resolved (null stays null)."""
    trimmed = F.trim(unit)
    return F.coalesce(F.element_at(_alias_map(), trimmed), trimmed)


def unit_info(canonical: Column) -> Column:
    """struct(dimension, scale, offset) of a canonical unit; null when unknown."""
    return F.element_at(_unit_map(), canonical)


def finite(value: Column) -> Column:
    """True when value is a real number (not null, NaN or infinite)."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def units_compatible(unit_from: Column, unit_to: Column) -> Column:
    """True when ``unit_from`` converts to ``unit_to`` (both canonical)."""
    f, t = unit_info(unit_from), unit_info(unit_to)
    return (unit_from.isNotNull() & unit_to.isNotNull()
            & ((unit_from == unit_to)
               | (f["dimension"].isNotNull() & (f["dimension"] == t["dimension"]))))


def convert_with(value: Column, unit_from: Column, unit_to: Column, info_from: Column,
                 info_to: Column) -> Column:
    """Converted value given canonical units and their looked-up info structs."""
    affine = ((value * info_from["scale"] + info_from["offset"]) - info_to["offset"]) / info_to["scale"]
    return (F.when(~finite(value), F.lit(None).cast("double"))
            .when(unit_from == unit_to, value)
            .when(info_from["dimension"].isNotNull() & (info_from["dimension"] == info_to["dimension"]), affine)
            .otherwise(F.lit(None).cast("double")))


def convert(value: Column, unit_from: Column, unit_to: Column) -> Column:
    """Converted value, or null when the value is not finite or the units do not convert.

    ``unit_from`` and ``unit_to`` must already be canonical (see ``canonical_unit``).
    Hot paths should use ``with_converted``, which looks each unit up once.
    """
    return convert_with(value, unit_from, unit_to, unit_info(unit_from), unit_info(unit_to))


def with_converted(df: DataFrame, value: str, unit_from: str, unit_to: str, out: str) -> DataFrame:
    """Add ``out`` = ``value`` converted from column ``unit_from`` to ``unit_to`` (raw names).

    Canonical names and unit info are projected once each, so every row does two
    alias lookups and two unit lookups whatever the expression later reuses.
    """
    staged = (df.withColumn("_uf", canonical_unit(F.col(unit_from)))
              .withColumn("_ut", canonical_unit(F.col(unit_to))))
    staged = staged.withColumn("_if", unit_info(F.col("_uf"))).withColumn("_it", unit_info(F.col("_ut")))
    return staged.withColumn(out, convert_with(F.col(value), F.col("_uf"), F.col("_ut"), F.col("_if"),
                                               F.col("_it"))).drop("_uf", "_ut", "_if", "_it")
