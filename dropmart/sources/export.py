"""Scan the flat order-line export.

The export is a folder (or file) of Parquet written by the source system. The
load reads 25 columns by name; anything else, such as ``exported_at``, is
ignored. Reading with the declared schema lets Spark prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropmart.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA

# Files whose footers are read at the same time.
FOOTERS_AT_ONCE = 32


class MissingColumnsError(ValueError):
    """The export lacks columns the load reads."""


def _check_columns(found: T.StructType, required: list[str], where: str = "export") -> None:
    missing = [c for c in required if c not in found.fieldNames()]
    if missing:
        raise MissingColumnsError(f"{where} lacks load columns: {', '.join(missing)}")


def _stored_schemas(spark: SparkSession, path: str) -> dict[str, T.StructType]:
    """The schema of every file of the export.

    Spark infers a folder's schema from one file and reads what others lack as NULL.
    Here executors read the footer of each file, many at a time.
    """
    listed = spark.read.parquet(path)
    files = [unquote(file) for file in listed.inputFiles()]
    if len(files) < 2:
        return {path: listed.schema}
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as readers:
        return dict(zip(files, readers.map(lambda file: spark.read.parquet(file).schema, files)))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The export's 25 load columns with their declared types.

    Repeated rows are kept. A load column that any of the files lacks is an error
    rather than a column of NULLs. Files that hold the declared types are read in one
    typed and pruned scan. Others, such as those with ids written as floating-point
    numbers, are conformed, and NaN becomes NULL.
    """
    alike: dict[tuple, list[str]] = {}
    for file, schema in _stored_schemas(spark, path).items():
        _check_columns(schema, EXPORT_COLUMNS, file)
        alike.setdefault(tuple(schema[name].dataType for name in EXPORT_COLUMNS), []).append(file)
    declared = tuple(field.dataType for field in EXPORT_SCHEMA.fields)
    if alike.keys() == {declared}:
        return spark.read.schema(EXPORT_SCHEMA).parquet(path)
    parts = [conform(spark.read.parquet(*files).select(*EXPORT_COLUMNS)) for files in alike.values()]
    return reduce(DataFrame.unionByName, parts)


def read_export_raw(spark: SparkSession, path: str) -> DataFrame:
    """The export's 25 load columns as stored, before any type coercion."""
    raw = spark.read.parquet(path)
    _check_columns(raw.schema, EXPORT_COLUMNS)
    return raw.select(*EXPORT_COLUMNS)


def _is_float(source: T.DataType) -> bool:
    return isinstance(source, (T.FloatType, T.DoubleType))


def _without_nan(c: Column, source: T.DataType) -> Column:
    return F.when(~F.isnan(c), c) if _is_float(source) else c


# The bigint range, for rounded fractional values.
_LONG_LOW, _LONG_HIGH = -(2**63), 2**63


def _converted(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(target, T.LongType):
        if isinstance(source, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            return c.cast(target)
        if isinstance(source, T.StringType):
            c = c.cast("decimal(38,10)")
        # Fractional ids and quantities round half away from zero, as a
        # numeric-to-bigint insert does.
        return F.round(_without_nan(c, source), 0).cast(target)
    if isinstance(target, T.DecimalType):
        # Casts to decimal round half away from zero.
        return _without_nan(c, source).cast(target)
    if isinstance(target, T.TimestampNTZType) and isinstance(source, T.TimestampType):
        # Keep the stored instant's UTC wall-clock, whatever the session zone.
        # Counted from a zone-free epoch, since a local time may not exist or occur twice.
        seconds = (F.unix_micros(c).cast("decimal(20,0)") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")
        epoch = F.lit("1970-01-01 00:00:00").cast(target)
        return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    return c.cast(target)


def _conform_column(name: str, c: Column, source: T.DataType, target: T.DataType) -> Column:
    """``c`` as ``target``; a present value that does not fit raises an error.

    With ANSI mode on the cast itself fails; the explicit check makes the job
    fail the same way when a session runs without it, where casts would
    return NULL (or saturate, for fractional values cast to bigint).
    """
    if source == target or isinstance(target, T.StringType):
        return c if source == target else c.cast(target)
    converted = _converted(c, source, target)
    present = c.isNotNull() & ~F.isnan(c) if _is_float(source) else c.isNotNull()
    fits = converted.isNotNull()
    if isinstance(target, T.LongType) and not isinstance(
        source, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    ):
        rounded = F.round(c.cast("double") if _is_float(source) else c.cast("decimal(38,10)"), 0)
        fits = fits & (rounded >= F.lit(_LONG_LOW)) & (rounded < F.lit(float(_LONG_HIGH)))
    error = F.raise_error(F.lit(f"{name}: a value does not fit {target.simpleString()}"))
    return F.when(present & ~fits, error).otherwise(converted)


def conform(df: DataFrame, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    """Coerce every column of ``schema`` to its declared type, as an insert would.

    Integral values are kept, fractional ids and quantities are rounded half
    away from zero, NaN becomes NULL, money and discounts are rounded to two
    places, timestamps become zone-free, and text is unchanged. A value that
    does not fit its type makes the job fail rather than turning into NULL,
    with or without ANSI mode. Input that already has the declared types
    passes through unchanged.
    """
    _check_columns(df.schema, schema.fieldNames())
    return df.select(
        *[
            _conform_column(f.name, F.col(f.name), df.schema[f.name].dataType, f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def conform_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export as stored and coerce it to the declared load types."""
    return conform(read_export_raw(spark, path))
