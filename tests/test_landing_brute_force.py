"""The delivered-line parser against a plain-Python reading of the same rules."""

import math
import os
import re
from decimal import Decimal

import duckdb
import pytest

from huddle import jobs
from huddle.schemas import VENUES_RAW

NULLS = {"NULL", "null", "NA", ""}
INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
RATING = re.compile(r"^[+-]?[0-9]?(\.[0-9]{0,2})?$")


def split(line):
    """Fields of one line, read character by character, or None if malformed."""
    fields, at = [], 0
    while True:
        if line[at:at + 1] == '"':
            at, field = at + 1, ""
            while True:
                end = line.find('"', at)
                if end < 0:
                    return None
                field += line[at:end]
                at = end + 1
                if line[at:at + 1] != '"':
                    break
                field, at = field + '"', at + 1
            if line[at:at + 1] not in (",", ""):
                return None
        else:
            end = line.find(",", at)
            end = len(line) if end < 0 else end
            field, at = line[at:end], end
        fields.append(field)
        if at == len(line):
            return fields
        at += 1


def classify(line):
    fields = split(line)
    if fields is None or len(fields) != len(VENUES_RAW.columns):
        return "field_count", None
    vals = [None if f in NULLS else f for f in fields]
    out = {}
    for c, v in zip(VENUES_RAW.columns, vals):
        t = c.dtype.simpleString()
        if v is None:
            out[c.name] = None
        elif t == "bigint":
            if not INT.match(v) or not -2**63 <= int(v) < 2**63:
                return "conversion", None
            out[c.name] = int(v)
        elif t == "double":
            if not DEC.match(v) or math.isinf(float(v)):
                return "conversion", None
            out[c.name] = float(v)
        elif t.startswith("decimal"):
            if not RATING.match(v) or not re.search("[0-9]", v):
                return "conversion", None
            out[c.name] = Decimal(v).quantize(Decimal("0.01"))
        else:
            out[c.name] = v
    for c in VENUES_RAW.columns:
        if c.max_len is not None and out[c.name] is not None and len(out[c.name]) > c.max_len:
            return "too_long", None
    return None, out


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_parser_matches_plain_python(spark, data_dir, sf):
    d = os.path.join(data_dir, sf)
    lines = duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{d}/landing_csv_lines.parquet') "
        "WHERE line_no <> 1").fetchall()
    want_rows, want_bad = [], {}
    for f, n, line in lines:
        reason, row = classify(line)
        if reason:
            want_bad[(f, n, line)] = reason
        else:
            want_rows.append((f, n, *[row[c.name] for c in VENUES_RAW.columns]))
    got_rows = [tuple(r) for r in jobs.parse_landing_csv(spark, d).collect()]
    got_bad = {(r[0], r[1], r[2]): r[3] for r in jobs.quarantine_csv_rejects(spark, d).collect()}
    assert got_bad == want_bad
    assert sorted(got_rows, key=repr) == sorted(want_rows, key=repr)
