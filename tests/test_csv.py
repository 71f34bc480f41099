"""CSV export and reading."""

from __future__ import annotations

import os

from churnlab.sources.tables import read_csv, write_csv


def test_round_trip_keeps_empty_text_nulls_and_quotes(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, " "), (4, 'say "hi", now'), (5, "two\nlines"), (6, "plain")]
    df = spark.createDataFrame(rows, "id int, note string")
    path = os.path.join(tmp_path, "export")
    write_csv(df.repartition(3), path)
    back = read_csv(spark, path, df.schema)
    assert sorted((r["id"], r["note"]) for r in back.collect()) == rows
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
