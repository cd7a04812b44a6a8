"""Uploaded CSV lines: binding by header name, quoting, and set-aside lines."""

from __future__ import annotations

from rarefind.columns import CONTENT_COLUMNS
from rarefind.sources.uploads import scan_uploads, split_fields


def _line(values, quote=False):
    return ",".join(f'"{v}"' if quote else v for v in values)


def test_made_up_files(spark):
    header = list(reversed(CONTENT_COLUMNS)) + ["Note"]
    good = [str(float(i)) for i in range(len(CONTENT_COLUMNS))]
    good[-1] = "1"  # Class
    values = list(reversed(good)) + ['"a, b ""quoted"" ☃"']
    # Made-up upload lines for the test: one well-formed file and one with a wrong-case column.
    rows = [
        ("f1.csv", 1, _line(header) + "\r"),
        ("f1.csv", 2, _line(values) + "\r"),
        ("f1.csv", 3, ""),
        ("f1.csv", 4, _line(values[:-2] + [""] + values[-1:])),
        ("f1.csv", 5, _line(values[:5] + ["n/a"] + values[6:])),
        ("f1.csv", 6, _line(values[:-1])),
        ("f1.csv", 7, _line(values[:-1], quote=True) + ',"x"'),
        ("f1.csv", 8, _line(list(reversed(good[:-1] + ["1e0"])) + ['"n"'])),
        ("f2.csv", 1, _line([("amount" if c == "Amount" else c) for c in CONTENT_COLUMNS])),
        ("f2.csv", 2, _line(good)),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    accepted, rejected = scan_uploads(df)
    acc = {(r.file_name, r.line_no): r for r in accepted.collect()}
    rej = {(r.file_name, r.line_no): r.reason for r in rejected.collect()}
    assert set(acc) == {("f1.csv", 2), ("f1.csv", 4), ("f1.csv", 7), ("f1.csv", 8)}
    r = acc[("f1.csv", 2)]
    assert r.Class == 1 and r.Time == 0.0 and r.Amount == float(len(CONTENT_COLUMNS) - 2)
    assert acc[("f1.csv", 4)].Time is None
    assert rej[("f1.csv", 5)].startswith("bad_value")
    assert rej[("f1.csv", 6)] == "field_count"
    assert rej[("f2.csv", 2)] == "missing_column:Amount"
    assert ("f1.csv", 3) not in acc and ("f1.csv", 3) not in rej


def test_lines_of_many_quoted_fields_are_split(spark):
    # Made-up lines for the test.
    lines = [(",".join(['"a,b"'] * 10_000),), ('x,"1,""2""",,y',), ("",)]
    long, short, empty = (r.f for r in spark.createDataFrame(lines, "line string").select(split_fields("line").alias("f")).collect())
    assert long == ["a,b"] * 10_000
    assert short == ["x", '1,"2"', "", "y"]
    assert empty == [""]
