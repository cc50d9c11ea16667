"""Opening uploaded files of every format through a Dataset, with known answers."""

import json
import os
import tempfile

import pytest

from veil.operators.dataset import Dataset
from veil.sources.files import format_of


def clinic_rows():
    # made-up clinic visits for the test: 400 patients, four clinics and age bands
    clinics = ["North", "South", "East", "West"]
    bands = ["18-29", "30-44", "45-64", "65+"]
    return [
        {"patient_id": f"P{1000 + i}", "full_name": f"Person {i}", "clinic": clinics[i % 4], "age_band": bands[i % 4], "visits": i % 9 + 1, "cost": 100 + (i % 50) * 17}
        for i in range(400)
    ]


def _write(fmt, folder):
    rows = clinic_rows()
    cols = list(rows[0])
    if fmt == "csv":
        path = os.path.join(folder, "clinic.csv")
        with open(path, "w") as f:
            f.write(",".join(cols) + "\n" + "\n".join(",".join(str(r[c]) for c in cols) for r in rows) + "\n")
    elif fmt == "json":
        path = os.path.join(folder, "clinic.json")
        with open(path, "w") as f:
            json.dump(rows, f, indent=1)
    else:
        path = os.path.join(folder, "clinic.ndjson")
        with open(path, "w") as f:
            f.write("\n".join(json.dumps(r) for r in rows) + "\n")
    return path


def test_quoted_cells_and_blanks(spark):
    folder = tempfile.mkdtemp(prefix="veil-src-")
    path = os.path.join(folder, "messy.csv")
    # made-up rows: a quoted comma, doubled quotes and blank cells
    with open(path, "w") as f:
        f.write('name,dept,note,pay\n"Doe, Jane",Ops,"she said ""hi""",100\nAl,,,\nBo,Ops,plain,300\n')
    ds = Dataset.open(spark, path)
    rows = {r["name"]: r for r in ds.df.collect()}
    assert rows["Doe, Jane"]["note"] == 'she said "hi"'
    assert rows["Al"]["dept"] is None
    assert {c.name: c.tier for c in ds.columns}["name"] == "identifier"
    out, suppressed = ds.aggregate("count", group_by=["dept"]).collect()
    assert out == [] and suppressed == 2


def test_format_by_extension():
    assert [format_of(p) for p in ["a.CSV", "b.tsv", "c.json", "d.ndjson", "e.parquet", "f", "g.txt"]] == [
        "csv", "tsv", "json", "ndjson", "parquet", "csv", "csv"
    ]
