"""Scans of the landing zone with declared schemas.

Each landed table is Parquet at ``<landing_dir>/<name>.parquet`` (a file or a
folder of files).  The scan checks the schema that Spark infers against the
declared one before any data is read.  Spark infers it from one file, so every
column also has a mark that the scan fills in for files without it, and a query
that meets the mark fails.  A feed whose columns or types drift in any file thus
fails loudly instead of loading nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import LANDED


class SchemaMismatch(ValueError):
    """Landed or stored data whose columns or types differ from the declaration."""


def landed_path(landing_dir: str, name: str) -> str:
    return f"{landing_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual, declared, what: str) -> None:
    got = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(want) - set(got))
    extra = sorted(set(got) - set(want))
    changed = sorted(n for n in want if n in got and got[n] != want[n])
    if missing or extra or changed:
        detail = []
        if missing:
            detail.append(f"missing {missing}")
        if extra:
            detail.append(f"unexpected {extra}")
        if changed:
            detail.append("type changed " + ", ".join(
                f"{n}: {want[n].simpleString()} -> {got[n].simpleString()}" for n in changed))
        raise SchemaMismatch(f"{what}: " + "; ".join(detail))


#: What a scan reads, as SQL, where a file lacks a column of this type; no feed holds these values.
MARKS = {"string": "'<no such column>'", "bigint": "-9223372036854775808L", "int": "int(-2147483648)",
         "array<struct<coordinates:string>>": "array(named_struct('coordinates', '<no such column>'))"}


def marked(schema: T.StructType) -> T.StructType:
    """The schema with the marks of absent columns.

    ``fetched_at`` has none: the files are pruned by it, and a table without it
    has no rows in any time range.
    """
    return T.StructType([T.StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": mark} if mark else {})
                         for f in schema for mark in [MARKS.get(f.dataType.simpleString())]])


def without_marks(df: DataFrame, what: str) -> DataFrame:
    """Fail on the first value of a column that its file lacks; only columns in use are checked."""
    checked = {}
    for field in df.schema:
        if mark := MARKS.get(field.dataType.simpleString()):
            message = F.lit(f"{what}: a file has no column {field.name}")
            checked[field.name] = F.when(F.col(field.name) == F.expr(mark), F.raise_error(message)).otherwise(F.col(field.name))
    return df.withColumns(checked)


def read_landed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Scan one landed table, verified against its declared schema."""
    declared = LANDED[name]
    path = landed_path(landing_dir, name)
    check_schema(spark.read.parquet(path).schema, declared, name)
    return without_marks(spark.read.schema(marked(declared)).parquet(path), name)


class Landing:
    """The seven landed feeds below one folder, scanned on demand."""

    def __init__(self, spark: SparkSession, landing_dir: str):
        self.spark = spark
        self.dir = landing_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED:
            return read_landed(self.spark, self.dir, name)
        raise AttributeError(name)
