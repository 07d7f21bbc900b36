"""CSV registry exports and GeoJSON outlines."""

import json
import os

from carbonlens.operators.prepare import prepare_credits, prepare_projects
from carbonlens.sources.credits import read_credits
from carbonlens.sources.projects import read_projects
from carbonlens.sources.shapes import read_country_shapes

# made-up registry export: a quoted comma, a doubled quote, a quoted line break, tokens
PROJECTS_CSV = '''project_id,name,country,project_type,issued,first_issuance_at,first_retirement_at,description
P1,Alpha,United States,Wind,10,2020-01-15T00:00:00Z,2022-01-15T00:00:00Z,plain
P2,"Beta ""two""","Korea, Republic of",Cookstove,NA,2020-12-31T23:30:00-03:00,,"line one
line two"
P3,Gamma,N/A,Forestry,,not-a-date,2021-01-01T00:00:00Z,
'''

CREDITS_CSV = '''project_id,quantity,transaction_date
P1,100,2021-01-05T00:00:00Z
P2,,2021-01-31T23:30:00-03:00
P3,30,
'''


def test_csv_registry(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "projects.csv"), "w") as fh:
        fh.write(PROJECTS_CSV)
    with open(os.path.join(tmp_dir, "credits.csv"), "w") as fh:
        fh.write(CREDITS_CSV)
    p = prepare_projects(read_projects(spark, os.path.join(tmp_dir, "projects.csv"), fmt="csv"))
    rows = {r["project_id"]: r for r in p.collect()}
    assert rows["P2"]["name"] == 'Beta "two"'
    assert rows["P2"]["country"] == "South Korea"
    assert rows["P2"]["description"] == "line one\nline two"
    assert rows["P2"]["issued"] is None and rows["P2"]["co2_reduced"] == 0.0
    assert rows["P2"]["implementation_year"] == 2021
    assert rows["P3"]["country"] is None and rows["P3"]["implementation_year"] == 1900
    assert [rows[k]["input_ordinal"] for k in ("P1", "P2", "P3")] == [0, 1, 2]
    c = prepare_credits(read_credits(spark, os.path.join(tmp_dir, "credits.csv"), fmt="csv"))
    prices = [r["price"] for r in c.orderBy("row_ordinal").collect()]
    assert prices[0] == 15.0 and prices[1] is None and abs(prices[2] - 8.02) < 1e-9


def test_geojson_round_trip(spark, tmp_dir):
    # made-up outlines: one Polygon, one MultiPolygon, one feature without a name
    features = [
        {"type": "Feature", "id": "F1", "properties": {"name": "Brazil", "continent": "Americas"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "id": "F2", "properties": {"name": "Vietnam", "continent": "Asia"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[0, 0], [2, 0], [2, 2], [0, 0]]],
                                                              [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}},
        {"type": "Feature", "id": "F3", "properties": {"name": None, "continent": "Europe"},
         "geometry": {"type": "Polygon", "coordinates": [[[9, 9], [8, 9], [8, 8], [9, 9]]]}},
    ]
    path = os.path.join(tmp_dir, "countries.geo.json")
    with open(path, "w") as fh:
        json.dump({"type": "FeatureCollection", "features": features}, fh, indent=2)
    shapes = {r["id"]: r for r in read_country_shapes(spark, path, fmt="geojson").collect()}
    assert set(shapes) == {"F1", "F2", "F3"}
    for f in features:
        got = shapes[f["id"]]
        assert got["name"] == f["properties"]["name"] and got["type"] == "Feature"
        assert json.loads(got["geometry"]) == f["geometry"]
