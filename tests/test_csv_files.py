"""CSV files keep their values."""

from __future__ import annotations

from geoenrich.sources.files import write_csv


def test_outer_spaces_and_quotes_survive(spark, tmp_path):
    rows = [(1, " padded "), (2, 'says "hi", twice'), (3, "plain")]
    folder = str(tmp_path / "out")
    write_csv(spark.createDataFrame(rows, "id long, name string"), folder, single_file=True)
    back = spark.read.option("header", True).option("escape", '"').schema("id long, name string").csv(folder)
    assert sorted(tuple(r) for r in back.collect()) == rows
