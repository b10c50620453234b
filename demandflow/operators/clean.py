"""Rule-driven cleaning of raw marketplace exports.

Each step is a column projection, so a chain of them collapses into one
Catalyst projection over the scan; the only shuffle is the final whole-row
deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandflow.functions.text import clean_city, clean_id, clean_state, clean_zip, strip_space
from demandflow.functions.time import parse_timestamp_text

# Numeric columns of the product catalogue whose gaps take the column median.
PRODUCT_NUMERIC_COLUMNS = [
    "product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
    "product_length_cm", "product_height_cm", "product_width_cm",
]

# Per-table numeric and text-timestamp columns of the marketplace export.
NUMERIC_COLUMNS = {
    "order_lines": ["order_item_id", "price", "freight_value"],
    "payments": ["payment_sequential", "payment_installments", "payment_value"],
    "reviews": ["review_score"],
    "geo_points": ["geolocation_lat", "geolocation_lng"],
    "products": PRODUCT_NUMERIC_COLUMNS,
}
TIMESTAMP_TEXT_COLUMNS = {"reviews": ["review_creation_date", "review_answer_timestamp"]}


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    return df.withColumns(exprs) if exprs else df


def normalize_ids(df: DataFrame) -> DataFrame:
    """Text columns ending in ``_id``: trimmed and lower-cased; '', 'nan' and 'none' become null.

    Numeric columns with such names (``order_item_id``) keep their type.
    """
    text = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return _replace(df, {c: clean_id(c) for c in df.columns if c.endswith("_id") and c in text})


def normalize_zip(df: DataFrame, width: int = 5) -> DataFrame:
    """Columns containing ``zip_code_prefix``: integer numerals left-padded to ``width``; else null."""
    return _replace(df, {c: clean_zip(c, width) for c in df.columns if "zip_code_prefix" in c})


def normalize_geo_text(df: DataFrame) -> DataFrame:
    """``*_city`` trimmed lower-case and ``*_state`` trimmed upper-case; placeholders become null."""
    exprs = {c: clean_city(c) for c in df.columns if c.endswith("_city")}
    exprs.update({c: clean_state(c) for c in df.columns if c.endswith("_state")})
    return _replace(df, exprs)


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cast the listed columns to their numeric type; unparsable values and NaN become null.

    Absent columns are skipped. Integer columns stay integer.
    """
    exprs = {}
    for c in cols:
        if c not in df.columns:
            continue
        dtype = df.schema[c].dataType.simpleString()
        target = dtype if dtype in ("int", "bigint", "double") else "double"
        v = F.col(c).try_cast(target)
        exprs[c] = F.nanvl(v, F.lit(None)) if target == "double" else v
    return _replace(df, exprs)


def normalize_timestamps(df: DataFrame, cols: list[str]) -> DataFrame:
    """Parse the listed text columns in the accepted layouts; others become null."""
    exprs = {}
    for c in cols:
        if c not in df.columns:
            continue
        if df.schema[c].dataType.simpleString() == "string":
            exprs[c] = parse_timestamp_text(c)
        else:
            exprs[c] = F.col(c).cast("timestamp_ntz")
    return _replace(df, exprs)


def fill_category(df: DataFrame, col: str = "product_category_name", default: str = "unknown") -> DataFrame:
    """Trim and lower-case the category; null becomes ``default``."""
    if col not in df.columns:
        return df
    return df.withColumn(col, F.coalesce(F.lower(strip_space(col)), F.lit(default)))


def impute_median(df: DataFrame, cols: list[str], approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Fill nulls of each column with that column's median over non-null values (0.0 if none).

    The medians come from one global aggregate (a single row, broadcast to every
    task). The exact median holds the column's values per group in memory; pass
    ``approximate=True`` for very large tables.
    """
    cols = [c for c in cols if c in df.columns]
    if not cols:
        return df
    if approximate:
        meds = [F.percentile_approx(c, 0.5, accuracy).cast("double").alias(f"__median_{c}") for c in cols]
    else:
        meds = [F.median(c).alias(f"__median_{c}") for c in cols]
    stats = df.agg(*meds)
    out = df.crossJoin(F.broadcast(stats))
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"__median_{c}"), F.lit(0.0)) for c in cols})
    return out.drop(*[f"__median_{c}" for c in cols])


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row distinct; nulls compare equal."""
    return df.dropDuplicates()


def clean_table_rows(df: DataFrame, table: str) -> DataFrame:
    """All per-row rules for ``table`` (ids, zips, places, numbers, dates, product fills), before deduplication."""
    out = normalize_ids(df)
    out = normalize_zip(out)
    out = normalize_geo_text(out)
    out = coerce_numeric(out, NUMERIC_COLUMNS.get(table, []))
    out = normalize_timestamps(out, TIMESTAMP_TEXT_COLUMNS.get(table, []))
    if table == "products":
        out = fill_category(out)
        out = impute_median(out, PRODUCT_NUMERIC_COLUMNS)
    return out


def normalize_table(df: DataFrame, table: str) -> DataFrame:
    """Clean ``table`` by its rules, then drop exact repeated rows (medians are taken before)."""
    return drop_exact_duplicates(clean_table_rows(df, table))


def distinct_with_counts(df: DataFrame) -> DataFrame:
    """Whole-row distinct with each row's multiplicity in ``__rows`` (one shuffle, map-side combined)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__rows"))


def quality_report_from_groups(table: str, groups: DataFrame, top: int = 8) -> DataFrame:
    """The report of ``quality_report`` from ``distinct_with_counts`` output, in one aggregation.

    ``rows_in`` is the summed multiplicity and ``rows_out`` the number of
    distinct rows, so the raw table is read once.
    """
    cols = [c for c in groups.columns if c != "__rows"]
    agg = groups.agg(
        F.sum("__rows").alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)],
    )
    return _report_row(table, agg, cols, top)


def _top_missing(cols: list[str], top: int):
    shares = F.array(*[
        F.struct(
            (F.lit(100.0) * F.col(f"__null_{i}") / F.col("rows_out")).alias("pct"), F.lit(c).alias("column")
        )
        for i, c in enumerate(cols)
    ])
    ranked = F.slice(
        F.array_sort(
            F.filter(shares, lambda s: s["pct"] > 0),
            lambda a, b: F.when(a["pct"] > b["pct"], -1).when(a["pct"] < b["pct"], 1)
            .when(a["column"] < b["column"], -1).when(a["column"] > b["column"], 1).otherwise(0),
        ),
        1, top,
    )
    return F.map_from_arrays(F.transform(ranked, lambda s: s["column"]), F.transform(ranked, lambda s: s["pct"]))


def _report_row(table: str, agg: DataFrame, cols: list[str], top: int) -> DataFrame:
    return agg.select(
        F.lit(table).alias("table_name"),
        F.col("rows_in").cast("bigint").alias("rows_in"),
        F.col("rows_out").cast("bigint").alias("rows_out"),
        (F.col("rows_in") - F.col("rows_out")).cast("bigint").alias("duplicates_removed"),
        F.when(F.col("rows_out") > 0, _top_missing(cols, top))
        .otherwise(F.create_map().cast("map<string,double>")).alias("top_missing"),
    )


def quality_report(table: str, rows_in: DataFrame | int, cleaned: DataFrame, top: int = 8) -> DataFrame:
    """One report row: rows in, rows out, duplicates removed and the ``top`` largest null shares.

    ``top_missing`` maps column name to its null percentage (0-100) over the
    cleaned rows, keeping non-zero shares only, largest first and ties by name.
    All counts come from one aggregate over ``cleaned`` plus one over the input.
    """
    cols = cleaned.columns
    agg = cleaned.agg(
        F.count(F.lit(1)).alias("rows_out"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)],
    )
    if isinstance(rows_in, DataFrame):
        n_in = rows_in.agg(F.count(F.lit(1)).alias("rows_in"))
    else:
        n_in = cleaned.sparkSession.range(1).select(F.lit(int(rows_in)).cast("bigint").alias("rows_in"))
    return _report_row(table, n_in.crossJoin(agg), cols, top)
