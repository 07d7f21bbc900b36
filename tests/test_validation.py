"""Rule checks on made-up raw rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from carbonlens.operators.validation import validate_credits, validate_projects
from carbonlens.sources.ordinal import with_file_position


def _raw(spark, tmp_dir, name, table):
    path = os.path.join(tmp_dir, name + ".parquet")
    pq.write_table(table, path)
    return with_file_position(spark.read.parquet(path), "input_ordinal" if name == "projects" else "row_ordinal")


def test_project_rules(spark, tmp_dir):
    # made-up registry rows, one per rule, plus a clean one
    t = pa.table({
        "project_id": ["A", "A", None, " ", "B", "C", "D", "E"],
        "country": ["X"] * 8, "project_type": ["T"] * 8,
        "issued": [1.0, 1.0, 1.0, 1.0, None, 1.0, 1.0, float("nan")],
        "first_issuance_at": ["2020-01-01", "2020-01-01", "2020-01-01", "2020-01-01", "2020-01-01",
                              "TBD", "2021-01-01", "none"],
        "first_retirement_at": ["2021-01-01", "2021-01-01", None, "N/A", "", "2019-13-45",
                                "2020-01-01", "NULL"],
    })
    got = {(r["input_ordinal"], r["rule"], r["value"])
           for r in validate_projects(_raw(spark, tmp_dir, "projects", t)).collect()}
    assert got == {
        (0, "repeated_id", "A"), (1, "repeated_id", "A"),
        (2, "missing_id", None), (3, "missing_id", None),
        (4, "missing_issued", None),
        (5, "bad_issuance_date", "TBD"), (5, "bad_retirement_date", "2019-13-45"),
        (6, "retirement_before_issuance", None),
        (7, "missing_issued", None),
    }


def test_credit_rules(spark, tmp_dir):
    # made-up transactions against a two-project registry
    projects = spark.createDataFrame([("A",), ("B",)], "project_id string")
    t = pa.table({
        "project_id": ["A", None, "Z", "A", "A", "B", "B", "A", "A"],
        "quantity": [1.0, 1.0, 1.0, None, -2.0, float("nan"), 3.0, 1.0, 1.0],
        "transaction_date": ["2021-01-01", "2021-01-01", "2021-01-01", "2021-01-01", "2021-01-01",
                             "2021-01-01", "na", "01/02/2021", "2021-01-01"],
    })
    got = {(r["row_ordinal"], r["rule"], r["value"])
           for r in validate_credits(_raw(spark, tmp_dir, "credits", t), projects).collect()}
    assert got == {
        (1, "missing_project_id", None), (2, "unknown_project", "Z"),
        (3, "missing_quantity", None), (4, "negative_quantity", None),
        (5, "missing_quantity", None), (6, "missing_date", None), (7, "bad_date", "01/02/2021"),
    }
