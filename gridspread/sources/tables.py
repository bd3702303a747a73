"""Reading input tables and writing output tables.

Input tables are Parquet files named ``<name>.parquet`` under a root folder.
Output tables are Parquet folders under a *warehouse* folder.  Jobs never
pick a machine-local folder on their own: the warehouse defaults to a
sub-folder of the session's ``spark.checkpoint.dir``, the shared folder a
cluster names for durable intermediate data.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.gridspread.warehouse.dir"
#: Replace a table, add rows to it, or fail if it exists.
WRITE_MODES = ("replace", "append", "fail")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scans one input table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the session."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder (for example on the "
            "cluster's distributed file system) for checkpoints and written tables"
        )
    return d


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``DataFrame.checkpoint`` use the configured shared folder."""
    d = checkpoint_dir(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def warehouse_dir(spark: SparkSession) -> str:
    """Folder that holds published tables.

    ``spark.gridspread.warehouse.dir`` wins; otherwise a ``warehouse``
    folder beside the checkpoints.
    """
    w = spark.conf.get(WAREHOUSE_CONF, None)
    return w if w else f"{checkpoint_dir(spark).rstrip('/')}/warehouse"


def run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, uniquely named folder under the warehouse for one run."""
    return f"{warehouse_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


#: Folder of one write: the version, for additions "+" and a label, and the commit.
PART = re.compile(r"v=([0-9]+)(?:\+([a-z0-9]+))?\.([0-9a-f]{12})")


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _fs(spark, folder)
    return [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []


def _committed_parts(spark: SparkSession, warehouse: str, name: str) -> list[tuple[int, str, str]]:
    """Version, label and folder of every committed write of a table, oldest version first."""
    commits = set(_names(spark, f"{warehouse.rstrip('/')}/_commits"))
    folder = table_path(warehouse, name)
    parts = [m for m in map(PART.fullmatch, _names(spark, folder)) if m and m[3] in commits]
    return sorted((int(m[1]), m[2] or "", f"{folder}/{m[0]}") for m in parts)


def committed_versions(spark: SparkSession, warehouse: str, name: str) -> list[int]:
    """Committed versions of a published table, oldest first."""
    return sorted({version for version, _, _ in _committed_parts(spark, warehouse, name)})


def has_table(spark: SparkSession, warehouse: str, name: str) -> bool:
    return bool(committed_versions(spark, warehouse, name))


def read_current(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Reads the latest committed version of a published table and what was added to it."""
    parts = _committed_parts(spark, warehouse, name)
    if not parts:
        raise FileNotFoundError(f"table {name} has no committed version under {warehouse}")
    return spark.read.parquet(*[folder for version, _, folder in parts if version == parts[-1][0]])


def added_part(spark: SparkSession, warehouse: str, name: str, label: str) -> str | None:
    """Folder of the rows that were added under a label, to any version."""
    return next((folder for _, known, folder in _committed_parts(spark, warehouse, name) if known == label), None)


def _prepare(df: DataFrame, sort_keys: list[str] | None) -> DataFrame:
    if sort_keys:
        return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return df


def check_mode(spark: SparkSession, warehouse: str, names: list[str], mode: str) -> None:
    """Refuses unknown write modes and, with ``fail``, tables that exist."""
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode {mode!r} is none of {', '.join(WRITE_MODES)}")
    taken = [n for n in names if mode == "fail" and has_table(spark, warehouse, n)]
    if taken:
        raise FileExistsError(f"table {taken[0]} exists under {warehouse}")


def publish_tables(spark: SparkSession, frames: dict[str, DataFrame], warehouse: str,
                   sort_keys: dict[str, list[str]] | None = None, mode: str = "replace",
                   label: str = "rows") -> dict[str, str]:
    """Writes several tables and makes all of them visible at once; the folder
    of the written rows by table name.

    Every write is a folder of its own that readers skip until its commit's
    marker exists.  One marker serves all tables of a call, so a run that stops
    anywhere before it leaves every table as it was.  ``replace`` writes a new
    version, ``append`` adds rows to the latest one under ``label``, and
    ``fail`` refuses tables that exist.  New rows may be computed from the old
    table.  Nothing is deleted: earlier versions stay for audit or rollback
    until an operator removes them.

    With ``sort_keys`` a table's rows are range-partitioned and sorted by those
    keys, so readers skip Parquet row groups when looking up a key range.
    """
    check_mode(spark, warehouse, list(frames), mode)
    commit = uuid.uuid4().hex[:12]
    before = {name: committed_versions(spark, warehouse, name) for name in frames}
    folders = {}
    for name, df in frames.items():
        latest = max(before[name], default=0)
        part = f"v={latest or 1}+{label}" if mode == "append" else f"v={latest + 1}"
        folders[name] = f"{table_path(warehouse, name)}/{part}.{commit}"
        _prepare(df, (sort_keys or {}).get(name)).write.mode("errorifexists").parquet(folders[name])
    for name, versions in before.items():
        if committed_versions(spark, warehouse, name) != versions:
            raise RuntimeError(f"another run has published {name} meanwhile; nothing committed")
    fs, marker = _fs(spark, f"{warehouse.rstrip('/')}/_commits/{commit}")
    if not fs.createNewFile(marker):
        raise RuntimeError(f"could not commit {', '.join(frames)}")
    return folders


def publish_table(spark: SparkSession, df: DataFrame, warehouse: str, name: str,
                  sort_keys: list[str] | None = None, mode: str = "replace", label: str = "rows") -> str:
    """:func:`publish_tables` for one table; the folder of the written rows."""
    return publish_tables(spark, {name: df}, warehouse, {name: sort_keys or []}, mode, label)[name]


def row_count(spark: SparkSession, path: str) -> int:
    """Rows of a written Parquet table (answered from file footers)."""
    return spark.read.parquet(path).count()
