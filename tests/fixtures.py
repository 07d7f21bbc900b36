"""Small hand-made market tables whose expected results are worked out by hand.

Every row here is invented for the tests.  The rows aim at the rules that
are easy to get wrong: country aliases, offsets that cross a year, missing
and junk dates, negative durations, a project without credits and a credit
without a project.
"""

from __future__ import annotations

import os

import pyarrow as pa

from tests.conftest import write_parquet

PROJECT_SCHEMA = pa.schema([
    ("project_id", pa.string()), ("name", pa.string()), ("registry", pa.string()),
    ("country", pa.string()), ("project_type", pa.string()), ("issued", pa.float64()),
    ("retired", pa.float64()), ("first_issuance_at", pa.string()),
    ("first_retirement_at", pa.string()), ("description", pa.string()),
])
CREDIT_SCHEMA = pa.schema([("project_id", pa.string()), ("quantity", pa.float64()),
                           ("transaction_date", pa.string())])


def _p(pid, name, country, ptype, issued, iss, ret):
    return dict(project_id=pid, name=name, registry="R", country=country, project_type=ptype,
                issued=issued, retired=None, first_issuance_at=iss, first_retirement_at=ret,
                description=None)


PROJECTS = [
    _p("P1", "Alpha", "United States", "Wind", 10.0, "2020-01-15T00:00:00Z", "2022-01-15T00:00:00Z"),
    _p("P2", "Beta", "Viet Nam", "Cookstove", 2500.0, "2020-12-31T23:30:00-03:00", "2022-01-01T02:30:00Z"),
    _p("P3", "Gamma", "Korea, Republic of", "Forestry", None, "", ""),
    _p("P4", "Delta", "Brazil", "Wind", 40.0, "2020-06-01T12:00:00Z", "2019-06-02T00:00:00Z"),
    _p("P5", "Epsilon", None, None, 7.0, "not-a-date", "2021-01-01T00:00:00Z"),
    _p("P6", "Zeta", "Brazil", "Landfill", 3000.0, "2021-03-01T00:00:00Z", None),
]

CREDITS = [
    dict(project_id="P1", quantity=100.0, transaction_date="2021-01-05T00:00:00Z"),
    dict(project_id="P1", quantity=200.0, transaction_date="2021-01-31T23:59:59Z"),
    dict(project_id="P2", quantity=50.0, transaction_date="2021-01-31T23:30:00-03:00"),
    dict(project_id="P3", quantity=10.0, transaction_date="2021-04-10T00:00:00Z"),
    dict(project_id="P4", quantity=None, transaction_date="2021-04-11T00:00:00Z"),
    dict(project_id="P5", quantity=30.0, transaction_date=None),
    dict(project_id="PX", quantity=70.0, transaction_date="2021-04-30T00:00:00Z"),
    dict(project_id="P4", quantity=20.0, transaction_date="2021-05-01T00:00:00Z"),
]


def write_golden(folder: str) -> str:
    write_parquet(os.path.join(folder, "projects.parquet"), PROJECTS, PROJECT_SCHEMA)
    write_parquet(os.path.join(folder, "credits.parquet"), CREDITS, CREDIT_SCHEMA)
    return folder
