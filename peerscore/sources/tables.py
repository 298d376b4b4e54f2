"""Declared-schema scans of the input tables.

Every table is read with its declared schema so that ids stay text and no type
is inferred. Floating point NaN means "missing" throughout this library, so the
readers turn NaN into NULL unless asked not to (``nan_to_null=False`` keeps the
raw values for feed-quality work that must see them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.sqltext import ident, select_sql


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all floating point) columns."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    targets = [c for c in (columns or floats) if c in floats]
    if not targets:
        return df
    wanted = set(targets)
    return select_sql(
        df,
        [
            f"nanvl({ident(f.name)}, CAST(NULL AS {f.dataType.simpleString()})) AS {ident(f.name)}"
            if f.name in wanted
            else ident(f.name)
            for f in df.schema.fields
        ],
    )


def read_table(spark: SparkSession, base_dir: str, name: str, *, nan_to_null_values: bool = True) -> DataFrame:
    """Scan one table of ``base_dir`` with its declared schema."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    return nan_to_null(df) if nan_to_null_values else df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, casting by name and adding absent ones as typed NULLs."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
