"""Delivered feed lines against a line-by-line parser written with ``csv``.

The parser below reads every stored line with Python's csv module and applies
the loading rules in plain Python; the Spark jobs must agree with it on the
bundled tables, including the folder of odd rows.
"""

from __future__ import annotations

import csv
import os
import re

import pandas as pd
import pytest

from flightlens import jobs
from flightlens.plans.warehouse import BOOKING_COLUMNS
from flightlens.sources import schemas
from tests.conftest import data_root

LONGS = {"customer": {"birth_mm", "birth_dd", "birth_yyyy"},
         "booking": {"flt_num", "num_pax", "seg_num", "conn_next", "conn_prev"}}
FIELDS = {"customer": [f.name for f in schemas.CUSTOMER.fields], "booking": BOOKING_COLUMNS}


def parse(feed: str, line: str):
    """(malformed, values) of one delivered line."""
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    names = FIELDS[feed]
    if line.count('"') % 2:
        return True, None
    fields = next(csv.reader([line]), [])
    if len(fields) != len(names):
        return True, None
    values = {}
    for name, text in zip(names, fields):
        if text == "":
            values[name] = None
        elif name in LONGS[feed]:
            if not re.fullmatch(r"-?[0-9]+", text) or not -2**63 <= int(text) < 2**63:
                return True, None
            values[name] = int(text)
        else:
            values[name] = text
    return False, values


def python_parsed_lines(data_dir: str, feed: str) -> pd.DataFrame:
    raw = pd.read_parquet(f"{data_dir}/feed_lines.parquet")
    raw = raw[raw.feed == feed].sort_values("line_id")
    first = raw.drop_duplicates(["file_name", "line_no"], keep="first")
    rows = []
    for rec in first.itertuples(index=False):
        bad, values = parse(feed, rec.line)
        rows.append({"file_name": rec.file_name, "line_no": rec.line_no, "line_id": rec.line_id,
                     "arrived_at": rec.arrived_at, "malformed": bad, **(values or {})})
    return pd.DataFrame(rows)


def folders():
    return ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", folders())
def test_customer_feed_load(spark, folder):
    d = os.path.join(data_root(), folder)
    ref = python_parsed_lines(d, "customer")
    per_file = ref.groupby("file_name").agg(
        malformed=("malformed", "sum"),
        bad_month=("birth_mm", lambda s: int(((s.notna()) & ~s.between(1, 12)).sum())))
    accepted = per_file[(per_file.malformed < 3) & (per_file.bad_month == 0)].index
    exp = ref[~ref.malformed & ref.file_name.isin(accepted)].copy()
    exp["birth_dd"] = exp.birth_dd.where(exp.birth_dd.between(1, 31))
    got = jobs.customer_feed_load(spark, d).toPandas()
    key = ["file_name", "line_no"]
    exp = exp[got.columns].sort_values(key).reset_index(drop=True)
    got = got.sort_values(key).reset_index(drop=True)
    assert len(got) == len(exp)
    for c in got.columns:
        a, b = got[c].astype(object).where(got[c].notna(), None), exp[c].astype(object).where(exp[c].notna(), None)
        assert [None if x is None else str(int(x)) if isinstance(x, float) else str(x) for x in a] == \
               [None if x is None else str(int(x)) if isinstance(x, float) else str(x) for x in b], c


@pytest.mark.parametrize("folder", folders())
def test_feed_file_audit(spark, folder):
    d = os.path.join(data_root(), folder)
    raw = pd.read_parquet(f"{d}/feed_lines.parquet")
    expected = {}
    for feed in ("customer", "booking"):
        ref = python_parsed_lines(d, feed)
        for name, grp in ref.groupby("file_name"):
            copies = int((raw.file_name == name).sum())
            expected[name] = (feed, len(grp), int(grp.malformed.sum()), copies - len(grp),
                              int(grp.malformed.sum()) < 3)
    got = {r.file_name: (r.feed, r.lines, r.malformed_lines, r.resent_lines, r.passed)
           for r in jobs.feed_file_audit(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", folders())
def test_booking_feed_load(spark, folder):
    d = os.path.join(data_root(), folder)
    ref = python_parsed_lines(d, "booking")
    good = ref[~ref.malformed]
    stats = pd.DataFrame({
        "malformed": ref.groupby("file_name").malformed.sum(),
        "parsed": good.groupby("file_name").size(),
        "null_pnr": good.groupby("file_name").pnr.apply(lambda s: int(s.isna().sum())),
        "future": good.groupby("file_name").pnr_creation_dt.apply(
            lambda s: int((s.isna() | (s > "2014-07-31")).sum())),
    }).fillna(0)
    ok = stats[(stats.malformed < 3) & (stats.null_pnr == 0)
               & ~((stats.parsed > 0) & (stats.future / stats.parsed.where(stats.parsed > 0) >= 0.001))]
    expected = good[good.file_name.isin(ok.index)]
    got = jobs.booking_feed_load(spark, d).toPandas()
    assert sorted(zip(got.file_name, got.line_no)) == sorted(zip(expected.file_name, expected.line_no))
    sample = got.iloc[0]
    assert sample.psj_id == (sample.cust_id + sample.pnr + sample.pnr_creation_dt + sample.flt_leg_dprt_dt
                             + sample.sch_leg_orig_cd + sample.sch_leg_dest_cd)


@pytest.mark.parametrize("folder", folders())
def test_delivery_quality_by_day(spark, folder):
    d = os.path.join(data_root(), folder)
    raw = pd.read_parquet(f"{d}/feed_lines.parquet")
    opened = raw.groupby("file_name").arrived_at.min().dt.date
    expected = {}
    for feed in ("customer", "booking"):
        ref = python_parsed_lines(d, feed)
        for name, grp in ref.groupby("file_name"):
            good = grp[~grp.malformed]
            if feed == "customer":
                violations = int((good.birth_mm.notna() & ~good.birth_mm.between(1, 12)).sum())
                rejected = grp.malformed.sum() >= 3 or violations > 0
            else:
                null_pnr = int(good.pnr.isna().sum())
                future = int((good.pnr_creation_dt.isna() | (good.pnr_creation_dt > "2014-07-31")).sum())
                violations = null_pnr + future
                rejected = grp.malformed.sum() >= 3 or null_pnr > 0 or (len(good) and future / len(good) >= 0.001)
            key = (feed, opened[name])
            n, r, lines, bad, v = expected.get(key, (0, 0, 0, 0, 0))
            expected[key] = (n + 1, r + int(bool(rejected)), lines + len(grp), bad + int(grp.malformed.sum()),
                             v + violations)
    got = {(r.feed, r.delivery_day): (r.n_files, r.n_rejected, r.lines, r.malformed_lines, r.violations)
           for r in jobs.delivery_quality_by_day(spark, d).collect()}
    assert got == expected
