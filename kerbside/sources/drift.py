"""Loading of landed availability files whose columns drift.

Every file is judged by its own columns.  One that lacks a declared column, or
has it with another type, is put aside as it is; further columns are stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import clean
from ..schemas import LANDED
from .store import append_table, existing_schema, table_path

RESULT = "file string, status string, problems array<string>"


def file_columns(spark: SparkSession, files: Sequence[str]) -> dict[str, dict[str, T.DataType]]:
    """Columns and types of every file, from its metadata alone."""
    def columns(file: str) -> dict[str, T.DataType]:
        return {field.name: field.dataType for field in spark.read.parquet(file).schema}

    with ThreadPoolExecutor(8) as pool:
        return dict(zip(files, pool.map(columns, files)))


def put_aside(spark: SparkSession, file: str, folder: str) -> None:
    """Copy a file, or a folder of part files, into the folder byte by byte; a number follows a name in use."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    source, name = hadoop.Path(file), file.rstrip("/").rsplit("/", 1)[-1]
    target, copies = hadoop.Path(folder, name), 1
    system = target.getFileSystem(conf)
    while system.exists(target):
        copies += 1
        target = hadoop.Path(folder, f"{name}.{copies}")
    system.mkdirs(target.getParent())
    hadoop.FileUtil.copy(source.getFileSystem(conf), source, system, target, False, conf)


def load_files(spark: SparkSession, files: Sequence[str], store_dir: str) -> DataFrame:
    """Append landed availability files to the stored table; one row (file, status, problems) per file.

    ``problems`` are the sorted names of columns that are missing or have
    another type; such a file goes to the store's ``quarantined_files`` and
    none of its rows are loaded.  Further columns are stored, null for files
    without them; their type is that of the stored table or else of the first
    file by name.  One that is named like a cleaned column gets the suffix
    ``_landed``.
    """
    declared = {field.name: field.dataType for field in LANDED["lot_readings"]}
    path = table_path(store_dir, "availability")
    stored = existing_schema(spark, path)
    cleaned = clean.clean_availability(spark.createDataFrame([], LANDED["lot_readings"])).columns

    def kept_name(name: str) -> str:
        return f"{name}_landed" if name in cleaned else name

    further = {} if stored is None else {field.name: field.dataType for field in stored if field.name not in cleaned}
    wanted, results = dict(declared), []
    for file, own in sorted(file_columns(spark, files).items()):
        known = wanted | {name: further[kept_name(name)] for name in own if name not in declared and kept_name(name) in further}
        problems = sorted({name for name in declared if name not in own} | {name for name in own if own[name] != known.get(name, own[name])})
        results.append((file, "quarantined" if problems else "loaded", problems))
        if not problems:
            wanted |= own
    good = [file for file, status, _ in results if status == "loaded"]
    if good:
        landed = spark.read.schema(T.StructType([T.StructField(*column) for column in wanted.items()])).parquet(*good)
        added = {name: kept_name(name) for name in wanted if name not in declared}
        append_table(spark, clean.clean_availability(landed.withColumnsRenamed(added), keep=tuple(added.values())), path,
                     partition_by=["date"], stored_schema=stored)
    for file, status, _ in results:
        if status == "quarantined":
            put_aside(spark, file, table_path(store_dir, "quarantined_files"))
    return spark.createDataFrame(results, RESULT)
