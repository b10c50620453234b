"""Readers and writers for tables kept as Parquet, CSV or JSON folders."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandflow.sources.schemas import RAW_SCHEMAS


def list_folder(spark: SparkSession, path: str) -> dict[str, bool]:
    """Names under ``path`` in any file system Spark can read, in order, and whether each is a folder.

    A path that does not exist or is a file has none.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place) or not files.getFileStatus(place).isDirectory():
        return {}
    return dict(sorted((s.getPath().getName(), s.isDirectory()) for s in files.listStatus(place)))


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Where table ``name`` lies under ``root``: ``<name>.parquet`` or a folder ``<name>``; None if neither exists."""
    names = list_folder(spark, root)
    return next((f"{root}/{n}" for n in (f"{name}.parquet", name) if n in names), None)


def find_table(root: str, name: str, extensions: tuple[str, ...] = (".parquet", ".csv")) -> str | None:
    """First path under ``root`` (searched depth-first, in name order) named ``name`` plus an extension."""
    spark = SparkSession.active()
    names = list_folder(spark, root)
    for entry in names:
        if entry in {name + e for e in extensions}:
            return f"{root}/{entry}"
    inner = (find_table(f"{root}/{entry}", name, extensions) for entry, folder in names.items() if folder)
    return next((p for p in inner if p), None)


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` stored under ``root`` as Parquet, projected onto its declared schema.

    The projection casts each declared column, so a file written with a wider
    or narrower type still yields the declared types; columns are pruned by
    Catalyst down to what the query uses.
    """
    schema = schema or RAW_SCHEMAS.get(name)
    df = spark.read.parquet(table_path(spark, root, name) or f"{root}/{name}.parquet")
    if schema is None:
        return df
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name!r} lacks required columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, columns: Iterable[str] | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Header CSV scan with a declared schema; a leading byte-order mark is dropped from the first name."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    df = reader.csv(path)
    first = df.columns[0]
    if first.startswith("\ufeff"):
        df = df.withColumnRenamed(first, first.lstrip("\ufeff"))
    return df.select(*columns) if columns else df


def read_tables(
    spark: SparkSession, root: str, names: Iterable[str] | None = None, fmt: str = "parquet",
) -> dict[str, DataFrame]:
    """Load every named table found anywhere under ``root`` (first match by name); raise when none is found."""
    names = list(names or RAW_SCHEMAS)
    found: dict[str, DataFrame] = {}
    for name in names:
        p = find_table(root, name, (f".{fmt}",))
        if p is None:
            continue
        if fmt == "csv":
            found[name] = read_csv(spark, p, RAW_SCHEMAS.get(name), multiline=True)
        else:
            found[name] = read_table(spark, p.rpartition("/")[0], name)
    if not found:
        raise FileNotFoundError(f"no input table among {names} under {root}")
    return found


class MarketplaceTables:
    """Lazily read raw marketplace tables from one folder, each read once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def write_table(
    df: DataFrame, path: str, fmt: str = "parquet", order_by: list[str] | None = None, mode: str = "errorifexists",
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df``; with ``order_by`` the files are globally sorted by range partitioning.

    By default an existing ``path`` is an error: outputs never replace data
    the job did not write.
    """
    out = df
    if order_by:
        out = out.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.json(path)
    else:
        w.parquet(path)


def write_splits(df: DataFrame, prefix: str, split_col: str = "split", order_by: list[str] | None = None,
                 fmt: str = "parquet") -> None:
    """One output folder per split value (``<prefix>_<split>``), each sorted by ``order_by``."""
    values = [r[0] for r in df.select(split_col).distinct().collect()]
    for v in sorted(values):
        write_table(df.filter(F.col(split_col) == v), f"{prefix}_{v}", fmt=fmt, order_by=order_by)


def write_report(records: list[DataFrame], path: str, fmt: str = "json") -> DataFrame:
    """Union report records by column name (missing columns null) and write them in one file."""
    out = records[0]
    for r in records[1:]:
        out = out.unionByName(r, allowMissingColumns=True)
    write_table(out.coalesce(1), path, fmt=fmt)
    return out


def append_new_results(results: DataFrame, path: str, keys: list[str], fmt: str = "parquet") -> DataFrame:
    """Append only rows whose ``keys`` are not yet stored at ``path``; return the rows appended.

    The anti join runs against the stored keys, so a rerun after a stop neither
    repeats nor loses keys.
    """
    spark = results.sparkSession
    stored = _read_if_exists(spark, path, fmt)
    new = results if stored is None else results.join(stored.select(*keys).distinct(), keys, "left_anti")
    write_table(new, path, fmt=fmt, mode="append")
    return new


def _read_if_exists(spark: SparkSession, path: str, fmt: str) -> DataFrame | None:
    written = any(n[0] not in "._" for n in list_folder(spark, path))
    return spark.read.format(fmt).load(path) if written else None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: the context's, else ``spark.checkpoint.dir``, else one in the warehouse."""
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/checkpoints")
        current = spark.sparkContext.getCheckpointDir()
    return current


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by a reliable checkpoint in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
