"""File positions: dense, in file-name order, independent of splitting."""

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from carbonlens.sources.credits import read_credits
from carbonlens.sources.projects import read_projects
from carbonlens.sources.tables import MissingInputError
import pytest


def _files(folder, sizes):
    rows, start = [], 0
    for i, n in enumerate(sizes):
        part = pd.DataFrame({"project_id": [f"P{(start + j) % 7}" for j in range(n)],
                             "quantity": [float(start + j) for j in range(n)],
                             "transaction_date": ["2021-01-01"] * n})
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False),
                       os.path.join(folder, f"part-{i:03d}.parquet"), row_group_size=37)
        rows += list(part["quantity"])
        start += n
    return rows


def test_parquet_positions_across_files_and_splits(spark, tmp_dir):
    expected = _files(tmp_dir, [250, 0, 1, 400, 99])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_credits(spark, tmp_dir).select("row_ordinal", "quantity").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = sorted(got)
    assert [r[0] for r in got] == list(range(len(expected)))
    assert [r[1] for r in got] == expected


def test_csv_positions_across_files_and_splits(spark, tmp_dir):
    expected = []
    for i, n in enumerate([120, 1, 300]):
        start = len(expected)
        lines = ["project_id,quantity,transaction_date"] + [
            f"P{start + j},{start + j},2021-01-01" for j in range(n)]
        with open(os.path.join(tmp_dir, f"c-{i}.csv"), "w") as fh:
            fh.write("\n".join(lines) + "\n")
        expected += [float(start + j) for j in range(n)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        got = sorted(read_credits(spark, tmp_dir, fmt="csv").select("row_ordinal", "quantity").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [r[0] for r in got] == list(range(len(expected)))
    assert [r[1] for r in got] == expected


def test_missing_input_and_columns(spark, tmp_dir):
    with pytest.raises(MissingInputError, match="nowhere"):
        read_credits(spark, os.path.join(tmp_dir, "nowhere"))
    pq.write_table(pa.table({"project_id": ["A"], "name": ["n"]}), os.path.join(tmp_dir, "p.parquet"))
    with pytest.raises(MissingInputError, match="country"):
        read_projects(spark, os.path.join(tmp_dir, "p.parquet"))


def test_tokens_become_null_and_defaults(spark, tmp_dir):
    # made-up rows: tokens and NaN the registry exports use for missing values
    pq.write_table(pa.table({"project_id": ["A", "NA", "B", "n/a"],
                             "transaction_date": ["", "null", "2021-01-01", " NA"]}),
                   os.path.join(tmp_dir, "c.parquet"))
    rows = read_credits(spark, os.path.join(tmp_dir, "c.parquet")).orderBy("row_ordinal").collect()
    assert [r["project_id"] for r in rows] == ["A", None, "B", None]
    assert [r["transaction_date"] for r in rows] == [None, None, "2021-01-01", " NA"]
    assert [r["quantity"] for r in rows] == [100.0] * 4
