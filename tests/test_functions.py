"""Column functions: id and postal-code cleaning, dates, distance and keyed draws."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from demandflow.functions import clean_id, clean_state, clean_zip, keyed_uniform, region_of_zip, week_start
from demandflow.functions.time import parse_timestamp_text


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("raw,want", [(" AB1 ", "ab1"), ("", None), ("None", None), ("\tNaN\t", None), ("x", "x")])
def test_clean_id(spark, raw, want):
    assert one(spark, clean_id, raw) == want


@pytest.mark.parametrize("raw,want", [
    ("1046", "01046"), (" 1046.0", "01046"), ("x", None), ("123456", "123456"), ("", None), ("nan", None),
    ("0001046", "01046"), ("0", "00000"), ("1046.5", None), (None, None),
])
def test_clean_zip(spark, raw, want):
    assert one(spark, clean_zip, raw) == want


def test_region_of_zip(spark):
    assert one(spark, region_of_zip, "1046") == "01"


def test_state_placeholders_any_case(spark):
    assert one(spark, clean_state, " none ") is None and one(spark, clean_state, " sp") == "SP"


def test_week_start_is_monday(spark):
    got = one(spark, week_start, dt.datetime(2018, 8, 26, 23, 59), "timestamp_ntz")
    assert got == dt.date(2018, 8, 20)


@pytest.mark.parametrize("text,want", [
    ("2017-03-01 00:00:00", dt.datetime(2017, 3, 1)), ("2017-03-01", dt.datetime(2017, 3, 1)),
    ("2017-03-01T10:00:00", dt.datetime(2017, 3, 1, 10)), ("2017/03/01 10:00", dt.datetime(2017, 3, 1, 10)),
    ("not a date", None),
])
def test_review_date_layouts(spark, text, want):
    assert one(spark, parse_timestamp_text, text) == want


def test_keyed_uniform_matches_md5_rule(spark):
    got = spark.range(1).select(keyed_uniform(0, "noise", F.lit("01_02"), F.lit("2018-01-01")).alias("u")).first()["u"]
    h = int(hashlib.md5(b"0:noise:01_02:2018-01-01").hexdigest()[:8], 16)
    assert got == (h + 0.5) / 2 ** 32


def test_date_texts_keep_their_time_in_any_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")  # clocks there skipped this midnight
    try:
        df = spark.createDataFrame([("2017-10-15 00:00:00",)], "t string").select(parse_timestamp_text("t").cast("string"))
        assert df.first()[0] == "2017-10-15 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
