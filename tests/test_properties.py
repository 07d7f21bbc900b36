"""Properties that hold for any input: generated credit tables and projects."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carbonlens.operators import explore, pricing, timeseries
from carbonlens.operators.join import join_projects_credits
from carbonlens.operators.prepare import prepare_credits, prepare_projects
from carbonlens.sources.credits import read_credits
from carbonlens.sources.projects import read_projects
from carbonlens.streaming.batches import commit_batch, read_committed

DATES = st.one_of(st.none(), st.sampled_from(["", "NA", "2021-01-05", "2021-03-31T23:59:59Z",
                                              "2021-04-01T00:30:00+02:00", "2022-12-01 10:00:00"]))
CREDIT = st.fixed_dictionaries({
    "project_id": st.sampled_from(["A", "B", "C", "Z", None]),
    "quantity": st.one_of(st.none(), st.floats(-50, 500, allow_nan=False)),
    "transaction_date": DATES,
})


def _write(rows, schema, name):
    folder = tempfile.mkdtemp(prefix="carbonlens-prop-")
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
    return path


CREDIT_SCHEMA = pa.schema([("project_id", pa.string()), ("quantity", pa.float64()),
                           ("transaction_date", pa.string())])
PROJECT_SCHEMA = pa.schema([("project_id", pa.string()), ("name", pa.string()), ("country", pa.string()),
                            ("project_type", pa.string()), ("issued", pa.float64()),
                            ("first_issuance_at", pa.string()), ("first_retirement_at", pa.string())])
# made-up registry with a repeated project id
PROJECTS = [
    {"project_id": "A", "name": "a", "country": "Brazil", "project_type": "Wind", "issued": 5.0,
     "first_issuance_at": "2020-01-01", "first_retirement_at": None},
    {"project_id": "B", "name": "b", "country": "Viet Nam", "project_type": "Forestry", "issued": None,
     "first_issuance_at": "TBD", "first_retirement_at": "2021-01-01"},
    {"project_id": "B", "name": "b2", "country": "Viet Nam", "project_type": "Forestry", "issued": 9.0,
     "first_issuance_at": "2021-06-01T00:00:00Z", "first_retirement_at": "2020-01-01"},
]


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(CREDIT, min_size=0, max_size=60))
def test_credit_invariants(spark, credits_rows):
    credits = prepare_credits(read_credits(spark, _write(credits_rows, CREDIT_SCHEMA, "c.parquet")))
    rows = credits.orderBy("row_ordinal").collect()
    assert [r["row_ordinal"] for r in rows] == list(range(len(credits_rows)))
    for r, src in zip(rows, credits_rows):
        if src["quantity"] is None:
            assert r["price"] is None
        else:
            assert r["price"] == src["quantity"] * 0.1 + 5 + (r["row_ordinal"] % 100) / 100
    monthly = timeseries.monthly_market(credits)
    dated = credits.where(F.col("transaction_date").isNotNull()).agg(F.sum("volume")).first()[0] or 0.0
    assert abs((monthly.agg(F.sum("volume")).first()[0] or 0.0) - dated) < 1e-6
    months = [r["month_end"] for r in monthly.collect()]
    assert months == sorted(set(months))

    projects = prepare_projects(read_projects(spark, _write(PROJECTS, PROJECT_SCHEMA, "p.parquet")))
    one = join_projects_credits(projects, credits)
    many = join_projects_credits(projects.repartition(3), credits.repartition(5))
    key = ["input_ordinal", "row_ordinal"]
    assert sorted(one.select(*key).collect()) == sorted(many.select(*key).collect())
    expected = sum(1 for c in credits_rows if c["project_id"] == "A") + \
        2 * sum(1 for c in credits_rows if c["project_id"] == "B")
    assert one.count() == expected
    a = explore.market_overview(one).first()
    b = explore.market_overview(many).first()
    assert a == b
    sample = explore.volume_price_sample(one, None, n=5).count()
    assert sample == min(5, explore.filter_year(one).count())
    scored = pricing.score_prices(projects).where(F.col("predicted_price") < 0).count()
    assert scored == 0


def test_uncommitted_attempt_is_invisible(spark, tmp_dir):
    sink = os.path.join(tmp_dir, "sink")
    good = spark.createDataFrame([(1,), (2,)], "v int")
    commit_batch(spark, sink, 0, {"out": good}, 2)
    # a crashed attempt of batch 1: data written, no commit marker
    good.write.parquet(os.path.join(sink, "out", "batch=1", "attempt=crashed"))
    commit_batch(spark, sink, 1, {"out": spark.createDataFrame([(3,)], "v int")}, 1)
    assert sorted(r[0] for r in read_committed(spark, sink, "out", "v int").collect()) == [1, 2, 3]
