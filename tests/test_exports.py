"""Exported files."""

from pathlib import Path

from agroclimate.sources.sinks import export_delimited


def test_one_file_per_scenario(spark, tmp_path):
    rows = spark.range(0, 900, 1, 6).selectExpr("id", "concat('s', id % 3) AS scenario")
    export_delimited(rows, f"{tmp_path}/out", ["scenario"])
    found = sorted(Path(tmp_path, "out").glob("*/*.csv"))
    assert [file.parent.name for file in found] == ["scenario=s0", "scenario=s1", "scenario=s2"]
    assert all(len(file.read_text().splitlines()) == 301 for file in found)
