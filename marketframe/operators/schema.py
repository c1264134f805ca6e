"""Schema enforcement for incoming batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A batch that cannot be conformed; the message names the column."""


_INTEGRAL = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


def safe_widening(src: T.DataType, dst: T.DataType) -> bool:
    """True when every value of ``src`` is exactly representable in ``dst``."""
    if src == dst or isinstance(src, T.NullType):
        return True
    if type(src) in _INTEGRAL and type(dst) in _INTEGRAL:
        return _INTEGRAL.index(type(src)) <= _INTEGRAL.index(type(dst))
    if type(src) in _INTEGRAL[:3] and isinstance(dst, T.DoubleType):
        return True
    if isinstance(src, T.FloatType) and isinstance(dst, T.DoubleType):
        return True
    if isinstance(src, T.DecimalType) and isinstance(dst, T.DecimalType):
        return dst.scale >= src.scale and dst.precision - dst.scale >= src.precision - src.scale
    if type(src) in _INTEGRAL and isinstance(dst, T.DecimalType):
        digits = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}[type(src)]
        return dst.precision - dst.scale >= digits
    if isinstance(src, T.DateType) and isinstance(dst, (T.TimestampType, T.TimestampNTZType)):
        return True
    return False


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return ``df`` in ``schema``'s column order and types.

    Names match without regard to case. Extra columns and unsafe type changes
    raise :class:`SchemaMismatch` naming the column; missing nullable columns
    are filled with null, missing non-nullable ones raise.
    """
    by_lower = {c.lower(): c for c in df.columns}
    targets = {f.name.lower() for f in schema.fields}
    extra = [c for c in df.columns if c.lower() not in targets]
    if extra:
        raise SchemaMismatch(f"unexpected column(s): {', '.join(extra)}")
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            if not f.nullable:
                raise SchemaMismatch(f"missing non-nullable column: {f.name}")
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        if not safe_widening(types[src], f.dataType):
            raise SchemaMismatch(f"column {f.name}: {types[src].simpleString()} is not a safe widening of "
                                 f"{f.dataType.simpleString()}")
        out.append(F.col(src).cast(f.dataType).alias(f.name))
    return df.select(*out)
