"""The cleaning report against a plain pandas computation of the same rules on the odd tables."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pytest

from demandflow.plans import marketplace as M

MISSING = {"", "nan", "none"}
ZIP = re.compile(r"^\s*0*([0-9]+?)(\.0)?\s*$")
NUMERIC = ["product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
           "product_length_cm", "product_height_cm", "product_width_cm"]


def clean_text(v, case):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    s = case(v.strip())
    return None if s.lower() in MISSING else s


def clean_zip(v):
    if v is None:
        return None
    m = ZIP.match(v)
    if not m:
        return None
    d = m.group(1)
    return d.zfill(5)


def expected_report(path: str, table: str) -> tuple[int, int, dict]:
    df = pd.read_parquet(path)
    rows_in = len(df)
    for c in df.columns:
        if c.endswith("_id") and df[c].dtype == object:
            df[c] = df[c].map(lambda v: clean_text(v, str.lower))
        if "zip_code_prefix" in c:
            df[c] = df[c].map(clean_zip)
        if c.endswith("_city"):
            df[c] = df[c].map(lambda v: clean_text(v, str.lower))
        if c.endswith("_state"):
            df[c] = df[c].map(lambda v: clean_text(v, str.upper))
    if table == "reviews":
        for c in ("review_creation_date", "review_answer_timestamp"):
            parsed = None
            for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d", "%Y-%m-%dT%H:%M:%S", "%Y/%m/%d %H:%M"):
                p = pd.to_datetime(df[c].map(lambda v: v.strip() if isinstance(v, str) else v), format=fmt, errors="coerce")
                parsed = p if parsed is None else parsed.fillna(p)
            df[c] = parsed
    if table == "products":
        df["product_category_name"] = df["product_category_name"].map(
            lambda v: v.strip().lower() if isinstance(v, str) else "unknown")
        for c in NUMERIC:
            med = df[c].median(skipna=True)
            df[c] = df[c].fillna(0.0 if pd.isna(med) else med)
    df = df.drop_duplicates()
    pct = (df.isna().mean() * 100)
    pct = pct[pct > 0].sort_index().sort_values(ascending=False, kind="stable").head(8)
    return rows_in, len(df), {k: float(v) for k, v in pct.items()}


@pytest.mark.parametrize("table", ["merchants", "shoppers", "geo_points", "products", "purchases", "order_lines",
                                   "payments", "reviews", "category_names"])
def test_cleaning_report_matches_pandas(spark, odd, table):
    got = {r.table_name: r for r in M.cleaning_report(spark, odd, [table]).collect()}[table]
    rows_in, rows_out, top = expected_report(os.path.join(odd, f"{table}.parquet"), table)
    assert (got.rows_in, got.rows_out, got.duplicates_removed) == (rows_in, rows_out, rows_in - rows_out)
    have = dict(got.top_missing)
    assert have.keys() == top.keys()
    assert all(abs(have[k] - top[k]) < 1e-9 for k in top)
