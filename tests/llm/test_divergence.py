"""Source divergence against SQL over the same documents, and runs against whole columns."""

import os

import duckdb
import numpy as np
import pytest

from termrank.llm import divergence
from termrank.llm.divergence import Runs, clustered, source_divergence
from termrank.llm.queries import diverging_sources
from termrank.llm.result_sql import SOURCE_DIVERGENCE


def expected(path):
    db = duckdb.connect()
    db.sql(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    return sorted(db.sql(SOURCE_DIVERGENCE).fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_sql(spark, data_root, folder, monkeypatch):
    if folder == "odd":
        monkeypatch.setattr(divergence, "BLOCK_CELLS", 100)  # many blocks
    got = diverging_sources(spark, os.path.join(data_root, folder)).collect()
    assert sorted(map(tuple, got)) == expected(os.path.join(data_root, folder, "documents.parquet"))


def test_odd_rows_equal_sql(spark, tmp_path):
    texts = ["Été ÉTÉ a-bİK", "the The THE x", None, "", "12 !", "long " * 5_000]
    rows = [(texts[i % 6], None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", "clash") for i in range(400)]
    rows += [("nothing shared", "fr", "only", "c"), (None, "de", "a", "c"), ("", "de", "b", "c")]
    df = spark.createDataFrame(rows, "text string, lang string, source string, term string")
    df.coalesce(1).write.parquet(str(tmp_path / "docs"))
    got = source_divergence(df).collect()
    assert sorted(map(tuple, got)) == expected(str(tmp_path / "docs" / "*.parquet"))
    assert [tuple(r) for r in got if r["lang"] == "de"] == [("de", "a", "pair", "b", 0, 1), ("de", "b", "pair", "a", 0, 1)]
    assert source_divergence(df.limit(0)).collect() == []


def test_runs_give_the_distance_of_whole_columns():
    columns = np.random.default_rng(1).integers(0, 3, (4, 500))
    ordered = clustered(columns)
    runs = [Runs(c) for c in ordered]
    assert all(runs[a].distance(runs[b]) == np.abs(columns[a] - columns[b]).sum() for a in range(4) for b in range(4))
    assert sum(len(r.starts) for r in runs) < sum(len(Runs(c).starts) for c in columns) / 2
