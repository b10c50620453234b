"""Readers: declared schemas, CSV with a byte-order mark, recursive lookup by name."""

from __future__ import annotations

import os

import pytest

from demandflow.sources.tables import find_table, read_csv, read_tables
from demandflow.sources.schemas import raw_schema


def test_csv_with_byte_order_mark(spark, out_dir):
    path = os.path.join(out_dir, "category_names.csv")
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write('product_category_name,product_category_name_english\nbeleza_saude,health_beauty\n"a,b",x\n')
    df = read_csv(spark, path)
    assert df.columns == ["product_category_name", "product_category_name_english"]
    assert sorted(r[0] for r in df.collect()) == ["a,b", "beleza_saude"]
    typed = read_csv(spark, path, raw_schema("category_names"))
    assert typed.count() == 2


def test_tables_found_recursively(spark, sf001, out_dir):
    nested = os.path.join(out_dir, "exports", "2018")
    os.makedirs(nested)
    spark.read.parquet(os.path.join(sf001, "merchants.parquet")).write.parquet(os.path.join(nested, "merchants.parquet"))
    assert find_table(out_dir, "merchants") == os.path.join(nested, "merchants.parquet")
    tables = read_tables(spark, out_dir, ["merchants", "products"])
    assert list(tables) == ["merchants"] and tables["merchants"].count() > 0
    with pytest.raises(FileNotFoundError):
        read_tables(spark, out_dir, ["products"])


def test_report_union_of_record_keys(spark, out_dir):
    from demandflow.sources.tables import write_report
    a = spark.createDataFrame([("x", 1)], "name string, rows bigint")
    b = spark.createDataFrame([("y", 0.5)], "name string, share double")
    write_report([a, b], os.path.join(out_dir, "report"))
    got = {r.name: (r.rows, r.share) for r in spark.read.json(os.path.join(out_dir, "report")).collect()}
    assert got == {"x": (1, None), "y": (None, 0.5)}


def test_split_outputs_sorted_per_split(spark, out_dir):
    from demandflow.sources.tables import write_splits
    df = spark.createDataFrame([("b", 2, "train"), ("a", 1, "train"), ("c", 3, "test")], "k string, v int, split string")
    write_splits(df, os.path.join(out_dir, "panel"), order_by=["k"])
    train = [r.k for r in spark.read.parquet(os.path.join(out_dir, "panel_train")).collect()]
    test = [r.k for r in spark.read.parquet(os.path.join(out_dir, "panel_test")).collect()]
    assert train == ["a", "b"] and test == ["c"]
