"""Text measures of column values, as built-in (JVM-side) expressions.

A value is measured through its Spark string form.  The rules follow the JVM
string and float semantics that data teams expect from a Scala profiler:

* blank: non-null and empty once every character up to U+0020 is trimmed from
  both ends (Java ``String.trim``), so tabs and controls are blank but a
  no-break space is not;
* numeric: the text parses as a Java ``float`` literal (``Float.valueOf``),
  which accepts padding, ``1e3``, ``1f``, ``2D``, ``NaN``, ``Infinity`` and hex
  floats, and rejects ``1,5``, ``nan``, ``inf`` and null;
* length: UTF-16 code units (an emoji counts 2), with null as 0;
* percentages: ``100 * (a / b)`` formatted to one decimal, half-even on the
  exact binary value, like ``java.text.DecimalFormat``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java String.trim() removes every character up to U+0020 at both ends.
BLANK_PATTERN = r"\A[\x00-\x20]*\z"

# The grammar accepted by java.lang.Float.valueOf, after trim().
NUMERIC_PATTERN = (
    r"\A[\x00-\x20]*[+-]?(NaN|Infinity|"
    r"(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+(\.[0-9a-fA-F]*)?|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)"
    r"[fFdD]?)[\x00-\x20]*\z"
)


# JSON text keeps only milliseconds of times unless told otherwise.
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def quoted(name: str) -> str:
    """A column name in which dots and backticks are plain characters."""
    return f"`{name.replace('`', '``')}`"


def is_blank(text: Column) -> Column:
    """True for non-null text that is empty after a JVM trim."""
    return text.rlike(BLANK_PATTERN)


def jvm_trim(text: Column) -> Column:
    """The text without characters up to U+0020 at both ends."""
    return F.regexp_replace(text, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def is_numeric(text: Column) -> Column:
    """True for text that parses as a Java float literal; null for null."""
    return text.rlike(NUMERIC_PATTERN)


def text_length(text: Column) -> Column:
    """Length in UTF-16 code units; null counts as 0."""
    return F.coalesce(
        (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int"), F.lit(0))


def percent(part: Column, whole: Column) -> Column:
    """``100 * (part / whole)`` rounded half-even to one decimal; null for 0 rows."""
    ratio = F.lit(100.0) * F.try_divide(part.cast("double"), whole.cast("double"))
    return F.format_number(ratio, 1).cast("double")


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def value_key(col: Column, dt: T.DataType) -> Column:
    """A string that identifies a value as Spark compares it natively.

    Binary values are keyed by their hex digits, nested values by their JSON
    text with map entries in key order; everything else by its Spark string form.  Float keys keep the raw
    text (``-0.0`` and ``0.0`` are reconciled when counting distinct values).
    """
    if isinstance(dt, T.StringType):
        return col
    if isinstance(dt, T.BinaryType):
        return F.hex(col)
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(_maps_in_order(col, dt), JSON_TIMES)
    return col.cast("string")


def _maps_in_order(col: Column, dt: T.DataType) -> Column:
    """A nested value with the entries of its maps, at any depth, in key order."""
    if isinstance(dt, T.MapType):
        keys = F.array_sort(F.map_keys(col))
        return F.map_from_arrays(keys, F.transform(keys, lambda k: _maps_in_order(col[k], dt.valueType)))
    if isinstance(dt, T.ArrayType):
        return F.transform(col, lambda v: _maps_in_order(v, dt.elementType)) if _has_map(dt) else col
    if isinstance(dt, T.StructType) and _has_map(dt):
        fields = [_maps_in_order(col.getField(f.name), f.dataType).alias(f.name) for f in dt.fields]
        return F.when(col.isNotNull(), F.struct(*fields))
    return col


def _has_map(dt: T.DataType) -> bool:
    return "map<" in dt.simpleString()


def key_text(key: Column, dt: T.DataType) -> Column:
    """The Spark string form of a value, recovered from its ``value_key``."""
    if isinstance(dt, T.BinaryType):
        return F.unhex(key).cast("string")
    return key
