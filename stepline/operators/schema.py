"""Declared target schemas: parse a DDL column list, check a result against it, apply it.

A declared schema gives a stored target its column names, order, types,
comments and NOT NULL markers.  It is applied after the rules.  Columns are
matched to the result ignoring case; a declared column the result lacks, a
result column the declaration lacks, or a type that would need a narrowing or
text-to-number cast rejects the step.  NOT NULL is checked on the data, as a
fail rule, because Parquet tables cannot enforce it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Numeric types in the order Spark widens them (a value may move right, never left).
NUMERIC_ORDER = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def parse_declared_schema(ddl: str | None) -> T.StructType | None:
    """The struct a DDL column list declares, or None when nothing is declared."""
    if ddl is None or not ddl.strip():
        return None
    return T.StructType.fromDDL(ddl)


def _numeric_rank(dt: T.DataType) -> int | None:
    for i, cls in enumerate(NUMERIC_ORDER):
        if isinstance(dt, cls):
            return i
    return None


def _integral_digits(dt: T.DataType) -> int | None:
    digits = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}
    for cls, n in digits.items():
        if isinstance(dt, cls):
            return n
    return None


def can_widen(src: T.DataType, dst: T.DataType) -> bool:
    """Whether every value of ``src`` converts to ``dst`` without loss of kind.

    Allowed: identical types, numeric widening, integers into decimals wide
    enough, decimals into wider decimals or doubles, anything atomic into
    text, dates into timestamps, NULL into anything, and the same rule
    element-wise for arrays, maps and structs.  Refused: narrowing and
    text-to-number, -date or -boolean casts.
    """
    if src == dst or isinstance(src, T.NullType):
        return True
    if isinstance(dst, T.StringType):
        return isinstance(src, T.AtomicType) and not isinstance(src, T.BinaryType)
    rs, rd = _numeric_rank(src), _numeric_rank(dst)
    if rs is not None and rd is not None:
        return rs <= rd
    if isinstance(dst, T.DecimalType):
        if isinstance(src, T.DecimalType):
            return dst.precision - dst.scale >= src.precision - src.scale and dst.scale >= src.scale
        digits = _integral_digits(src)
        return digits is not None and dst.precision - dst.scale >= digits
    if isinstance(src, T.DecimalType) and isinstance(dst, (T.DoubleType, T.FloatType)):
        return True
    if isinstance(src, T.DateType) and isinstance(dst, (T.TimestampType, T.TimestampNTZType)):
        return True
    if isinstance(src, T.TimestampNTZType) and isinstance(dst, T.TimestampType):
        return True
    if isinstance(src, T.ArrayType) and isinstance(dst, T.ArrayType):
        return can_widen(src.elementType, dst.elementType)
    if isinstance(src, T.MapType) and isinstance(dst, T.MapType):
        return can_widen(src.keyType, dst.keyType) and can_widen(src.valueType, dst.valueType)
    if isinstance(src, T.StructType) and isinstance(dst, T.StructType):
        if len(src.fields) != len(dst.fields):
            return False
        return all(
            a.name.lower() == b.name.lower() and can_widen(a.dataType, b.dataType)
            for a, b in zip(src.fields, dst.fields)
        )
    return False


@dataclass(frozen=True)
class SchemaMismatch:
    column: str
    problem: str  # 'missing', 'extra' or 'incompatible_type'
    declared_type: str | None
    actual_type: str | None


def schema_mismatches(actual: T.StructType, declared: T.StructType) -> list[SchemaMismatch]:
    """Declared columns the result lacks, result columns not declared, and type clashes."""
    have = {f.name.lower(): f for f in actual.fields}
    want = {f.name.lower(): f for f in declared.fields}
    out = []
    for f in declared.fields:
        got = have.get(f.name.lower())
        if got is None:
            out.append(SchemaMismatch(f.name, "missing", f.dataType.simpleString(), None))
        elif not can_widen(got.dataType, f.dataType):
            out.append(SchemaMismatch(f.name, "incompatible_type", f.dataType.simpleString(), got.dataType.simpleString()))
    for f in actual.fields:
        if f.name.lower() not in want:
            out.append(SchemaMismatch(f.name, "extra", None, f.dataType.simpleString()))
    return out


class SchemaConflict(ValueError):
    def __init__(self, mismatches: list[SchemaMismatch]):
        self.mismatches = mismatches
        detail = ", ".join(f"{m.column}: {m.problem}" for m in mismatches)
        super().__init__(f"result does not fit the declared schema ({detail})")


def declared_columns(schema: T.StructType, declared: T.StructType) -> list[Column]:
    """The columns of ``schema`` under the declared names, order and types, with comments attached.

    Raises :class:`SchemaConflict` if they do not fit.  Nullability is not changed here;
    NOT NULL columns are checked on the data when publishing.
    """
    problems = schema_mismatches(schema, declared)
    if problems:
        raise SchemaConflict(problems)
    have = {f.name.lower(): f for f in schema.fields}
    cols = []
    for f in declared.fields:
        source = have[f.name.lower()]
        column = F.col(f"`{source.name}`")
        if source.dataType != f.dataType:
            column = column.cast(f.dataType)
        meta = {"comment": f.metadata["comment"]} if "comment" in f.metadata else {}
        cols.append(column.alias(f.name, metadata=meta))
    return cols


def apply_declared_schema(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Project ``df`` onto the declared columns; see :func:`declared_columns`."""
    return df.select(*declared_columns(df.schema, declared))


def not_null_columns(declared: T.StructType | None) -> list[str]:
    return [] if declared is None else [f.name for f in declared.fields if not f.nullable]

