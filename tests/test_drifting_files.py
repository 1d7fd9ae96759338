"""Files with missing, retyped and further columns; all readings are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kerbside.schemas import LANDED
from kerbside.sources.drift import load_files
from kerbside.sources.store import read_table


def test_every_file_is_judged_by_its_own_columns(spark, tmp_path):
    row = (1, dt.datetime(2025, 3, 1, 8), 0, "P1", "C", "12", None)
    plain = spark.createDataFrame([row, row], LANDED["lot_readings"])
    files = {
        "a": plain.select(*reversed(plain.columns)),
        "b": plain.drop("lotsAvailable", "lotType"),
        "c": plain.withColumn("poll_id", F.col("poll_id").cast("string")).drop("src_pos"),
        "d": plain.withColumns({"operator": F.lit("A"), "region": F.lit(7)}),
        "e": plain.withColumn("lotsAvailable", F.lit(None).cast("string")),
        "f": plain.withColumn("operator", F.lit(1)),
    }
    for name, df in files.items():
        df.coalesce(1).write.parquet(f"{tmp_path}/landing/{name}")
    store = f"{tmp_path}/store"
    found = load_files(spark, [f"{tmp_path}/landing/{name}" for name in "fbdcea"], store).collect()
    assert {r.file[-1]: (r.status, r.problems) for r in found} == {
        "a": ("loaded", []), "b": ("quarantined", ["lotType", "lotsAvailable"]), "c": ("quarantined", ["poll_id", "src_pos"]),
        "d": ("loaded", []), "e": ("loaded", []), "f": ("quarantined", ["operator"])}
    stored = read_table(spark, f"{store}/availability").select("lotsAvailable", "operator", "region_landed").collect()
    assert sorted(map(tuple, stored), key=str) == [(12, "A", 7)] * 2 + [(12, None, None)] * 2 + [(None, None, None)] * 2
    aside = spark.read.parquet(f"{store}/quarantined_files/c")
    assert aside.schema == spark.read.parquet(f"{tmp_path}/landing/c").schema and aside.count() == 2

    again = load_files(spark, [f"{tmp_path}/landing/f"], store).collect()
    assert [(r.status, r.problems) for r in again] == [("quarantined", ["operator"])]
    assert spark.read.parquet(f"{store}/quarantined_files/f.2").count() == 2
