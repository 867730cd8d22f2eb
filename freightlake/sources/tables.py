"""Table I/O: scans, overwrite and append sinks, keyed upsert.

A table is a path plus a format chosen by the caller. Parquet tables that
are updated in place (upsert, streaming merge) are kept as versioned
snapshot folders ``<path>/v=<n>``: every update writes a complete new
snapshot and readers take the highest finished one, so a failed or
repeated update never damages the table it read from. Delta tables, where
the Delta package is on the class path, are merged with ``MERGE``.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

SNAPSHOT_PREFIX = "v="


# ---------------------------------------------------------------------------
# File system helpers (Hadoop FileSystem, so they work on HDFS, S3A, GCS, ...)
# ---------------------------------------------------------------------------


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file; a folder, a pattern or an absent path is not."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


# ---------------------------------------------------------------------------
# Workspace: shared folder for checkpoints and job output
# ---------------------------------------------------------------------------


def workspace(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir``), which
    on a cluster must name storage every executor can reach. Only a local
    session without one gets a fresh temporary folder; a cluster session
    without one is an error, since machine-local folders do not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="freightlake-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def new_run_folder(spark: SparkSession, name: str = "run") -> str:
    """A fresh, unique folder under the workspace for one job's tables."""
    return f"{workspace(spark)}/freightlake/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage."""
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------------------
# Scans
# ---------------------------------------------------------------------------


def source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def snapshot_versions(spark: SparkSession, path: str) -> list[int]:
    versions = []
    for child in list_children(spark, path):
        if child.startswith(SNAPSHOT_PREFIX):
            try:
                version = int(child[len(SNAPSHOT_PREFIX):])
            except ValueError:
                continue
            if path_exists(spark, f"{path}/{child}/_SUCCESS"):
                versions.append(version)
    return sorted(versions)


def latest_snapshot(spark: SparkSession, path: str) -> int | None:
    versions = snapshot_versions(spark, path)
    return versions[-1] if versions else None


def table_version(spark: SparkSession, path: str, format: str = "parquet") -> int:
    """The newest version of a snapshot table or Delta table."""
    if format == "delta":
        from delta.tables import DeltaTable

        return int(DeltaTable.forPath(spark, path).history(1).select("version").first()[0])
    version = latest_snapshot(spark, path) if format == "parquet" else None
    if version is None:
        raise ValueError(f"the table of format {format!r} at {path} has no versions")
    return version


def read_table(spark: SparkSession, path: str, format: str = "parquet", version: int | None = None) -> DataFrame:
    """Read a table: its current contents, or those of ``version``.

    For a snapshot table the current contents are its newest finished
    snapshot; for a table landed by batch (``batch_id=`` folders) the batch
    column is dropped so the schema is the table's own.
    """
    if version is not None and format != "parquet":
        return spark.read.format(format).option("versionAsOf", version).load(path)
    if format == "parquet":
        version = latest_snapshot(spark, path) if version is None else version
        if version is not None:
            return spark.read.parquet(f"{path}/{SNAPSHOT_PREFIX}{version}")
        df = spark.read.parquet(path)
        return df.drop("batch_id") if "batch_id" in df.columns else df
    return spark.read.format(format).load(path)


def table_exists(spark: SparkSession, path: str, format: str = "parquet") -> bool:
    if format == "parquet":
        return path_exists(spark, path) and bool(list_children(spark, path))
    try:
        spark.read.format(format).load(path).schema
        return True
    except AnalysisException:
        return False


# ---------------------------------------------------------------------------
# Sinks
# ---------------------------------------------------------------------------


def overwrite_table(df: DataFrame, path: str, format: str = "parquet", options: dict | None = None) -> None:
    """Replace a whole table with ``df``."""
    df.write.format(format).options(**(options or {})).mode("overwrite").save(path)


def append_batch(df: DataFrame, path: str, batch_id: int | str, format: str = "parquet") -> None:
    """Append one micro-batch, idempotently per batch id.

    The batch lands in its own ``batch_id=<n>`` partition written with dynamic
    partition overwrite, so re-running batch ``n`` after a crash replaces what
    its first attempt wrote and never adds a second copy. A non-numeric
    ``batch_id`` (such as ``"initial"``) labels rows imported by other means.
    """
    (
        df.withColumn("batch_id", F.lit(str(batch_id)))
        .write.format(format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .save(path)
    )


def write_snapshot(df: DataFrame, path: str, version: int) -> None:
    """Write ``df`` as snapshot ``version`` of a snapshot table (idempotent per version)."""
    df.write.mode("overwrite").parquet(f"{path}/{SNAPSHOT_PREFIX}{int(version)}")


# ---------------------------------------------------------------------------
# Keyed upsert
# ---------------------------------------------------------------------------


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], deleted: str | None = None) -> DataFrame:
    """Keyed upsert as a DataFrame: source rows replace matching target rows.

    Matched target rows are replaced entirely (NULLs included), unmatched
    source rows are inserted and target-only rows are kept. Nothing is
    deleted, except the keys whose boolean source column ``deleted`` is true.
    Source keys must be unique. Plans as one anti join and a union.
    """
    keys = list(keys)
    kept = target.join(source.select(*keys), on=keys, how="left_anti").select(*target.columns)
    return kept.unionByName(_live(source, deleted).select(*target.columns))


def _live(source: DataFrame, deleted: str | None) -> DataFrame:
    """Source rows that aren't marked as deleted, without the mark."""
    return source if deleted is None else source.where(~F.col(deleted)).drop(deleted)


def conditional_upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert where a source row wins only if its ``order`` tuple is not older.

    Used when updates may arrive out of order (streams, replays): a source
    row replaces the target row of its key only when its ``order`` tuple is
    greater than or equal to the target's. Source keys must be unique.

    The target meets the source only in an inner join (to find source rows
    that are older than the target's) and a left-anti join on the winning
    source keys; both can build on the source side, so when a micro-batch
    is small adaptive execution broadcasts it and the target is not
    shuffled.
    """
    keys = list(keys)
    current = target.select(*keys, F.struct(*[F.col(c) for c in order]).alias("_current"))
    incoming = source.select(*keys, F.struct(*[F.col(c) for c in order]).alias("_incoming"))
    older = current.join(incoming, on=keys, how="inner").where(F.col("_incoming") < F.col("_current"))
    newer = source.join(older.select(*keys), on=keys, how="left_anti")
    return upsert(target, newer, keys)


def _rows_outside_snapshots(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a table written without snapshots, or None if it has none."""
    parts = [c for c in list_children(spark, path) if not c.startswith((SNAPSHOT_PREFIX, "_", "."))]
    if not parts:
        return None
    rows = spark.read.option("basePath", path).parquet(*[f"{path}/{c}" for c in parts])
    return rows.drop("batch_id") if any(c.startswith("batch_id=") for c in parts) else rows


def merge_table(
    spark: SparkSession,
    source: DataFrame,
    path: str,
    keys: Sequence[str],
    format: str = "parquet",
    order: Sequence[str] | None = None,
    version: int | None = None,
    deleted: str | None = None,
) -> int:
    """Upsert ``source`` into the table at ``path``, creating it when absent.

    The rows of a plain Parquet table become part of its first snapshot.
    Returns the snapshot version written (0 for a new table). ``version``
    fixes the snapshot number, which makes a retried streaming batch
    rewrite the same snapshot instead of adding one. With ``order`` the
    newer row by that tuple wins (see :func:`conditional_upsert`). Without
    one, keys whose boolean source column ``deleted`` is true are removed.
    """
    keys = list(keys)
    if order and deleted:
        raise ValueError("a merge takes either an order or a column of deletions")
    if format == "delta":
        return _merge_delta(spark, source, path, keys, order, version, deleted)
    if format != "parquet":
        raise ValueError(f"tables of format {format!r} cannot be merged; use 'parquet' or 'delta'")
    current = latest_snapshot(spark, path)
    if version is not None and current is not None and current >= version:
        base_version = max((v for v in snapshot_versions(spark, path) if v < version), default=None)
    else:
        base_version = current
    if base_version is None:
        new_version = 0 if version is None else int(version)
        target = _rows_outside_snapshots(spark, path)
        if target is None:
            write_snapshot(_live(source, deleted), path, new_version)
            return new_version
    else:
        new_version = base_version + 1 if version is None else int(version)
        target = spark.read.parquet(f"{path}/{SNAPSHOT_PREFIX}{base_version}")
    merged = conditional_upsert(target, source, keys, order) if order else upsert(target, source, keys, deleted)
    write_snapshot(merged, path, new_version)
    return new_version


def _merge_delta(spark: SparkSession, source: DataFrame, path: str, keys: list[str],
                 order: Sequence[str] | None = None, version: int | None = None, deleted: str | None = None) -> int:
    """``MERGE`` into a Delta table: update all columns of matches, insert the rest.

    With ``order`` a match is updated only when the source row is not older.
    With ``version`` the merge is tagged with Delta's transaction identifiers
    (application id: the table path), so a retried batch is skipped by Delta
    instead of being applied twice.
    """
    try:
        from delta.tables import DeltaTable
    except ImportError as exc:
        raise RuntimeError("format 'delta' needs the delta-spark package") from exc
    if not DeltaTable.isDeltaTable(spark, path):
        _live(source, deleted).write.format("delta").mode("overwrite").save(path)
        return 0
    on = " AND ".join(f"t.`{k}` = s.`{k}`" for k in keys)
    newer = None
    if order:
        incoming = ", ".join(f"s.`{c}`" for c in order)
        current = ", ".join(f"t.`{c}`" for c in order)
        newer = f"struct({incoming}) >= struct({current})"
    conf = spark.conf
    if version is not None:
        conf.set("spark.databricks.delta.write.txnAppId", path)
        conf.set("spark.databricks.delta.write.txnVersion", str(int(version)))
    try:
        merge = DeltaTable.forPath(spark, path).alias("t").merge(source.alias("s"), on)
        if deleted:
            merge = merge.whenMatchedDelete(condition=f"s.`{deleted}`")
        merge = merge.whenMatchedUpdateAll(condition=newer) if newer else merge.whenMatchedUpdateAll()
        merge.whenNotMatchedInsertAll(condition=f"NOT s.`{deleted}`" if deleted else None).execute()
    finally:
        if version is not None:
            conf.unset("spark.databricks.delta.write.txnAppId")
            conf.unset("spark.databricks.delta.write.txnVersion")
    return DeltaTable.forPath(spark, path).history(1).select("version").first()[0]
