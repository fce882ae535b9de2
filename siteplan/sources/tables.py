"""Reading and writing stored layers.

Landed inputs are Parquet tables named ``<folder>/<name>.parquet``.  Layers this
library writes live under one layer root: the Spark setting
``siteplan.layers.dir`` when present, else a ``siteplan-layers`` folder inside the
cluster's shared checkpoint folder, so every executor and every rerun sees them.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one landed Parquet table; filters and projections push down to the scan."""
    return spark.read.parquet(table_path(folder, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the folder must be named by the session (shared storage every
    executor reaches); only a single-machine session gets a temporary one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at storage every executor reaches")
        # A single-machine session has no shared storage to name; its own temp folder serves.
        configured = os.path.join(tempfile.mkdtemp(prefix="run-"), "checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def layer_root(spark: SparkSession) -> str:
    root = spark.conf.get("siteplan.layers.dir", None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/siteplan-layers"


def layer_path(spark: SparkSession, name: str) -> str:
    return f"{layer_root(spark)}/{name}"


def read_layer(
    spark: SparkSession,
    name: str,
    override: str | None = None,
    require_rows: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Read a stored layer by its default name or a non-blank override.

    A missing table is an error; with ``require_rows`` an empty one is too.
    ``folder`` holds landed tables; without it the layer root is used.
    """
    chosen = override if override is not None and override.strip(" ") != "" else name
    path = table_path(folder, chosen) if folder else layer_path(spark, chosen)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise FileNotFoundError(f"layer {chosen!r} not found at {path}") from exc
    if require_rows and df.isEmpty():
        raise ValueError(f"layer {chosen!r} is empty")
    return df


def write_layer(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    files: int | None = None,
    merge_schema: bool = False,
) -> None:
    """Write a layer as Parquet.

    ``overwrite`` replaces data and schema; ``append`` adds rows, and with
    ``merge_schema`` readers see the union of old and new columns.  ``files``
    fixes the output file count; otherwise a rebalance hint lets adaptive
    execution size the files.
    """
    out = df.repartition(files) if files else df.hint("rebalance")
    writer = out.write.mode(mode)
    if merge_schema:
        writer = writer.option("mergeSchema", "true")
    writer.parquet(path)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read a layer written by several appends with widened schemas."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def new_run_id() -> str:
    return str(uuid.uuid4())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def local_folder(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_parent(path: str) -> None:
    if "://" not in path:
        os.makedirs(os.path.dirname(local_folder(path)) or ".", exist_ok=True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result once to the shared checkpoint folder and read it back.

    One pass over the plan (a reliable RDD checkpoint computes it twice unless
    cached), columnar storage, and a plan that starts from files, so a lost
    executor never replays the stages before it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if _intermediate.get() is not None:
        _intermediate.get().append(path)
    return spark.read.parquet(path)


#: Tables that ``materialize`` wrote since the outermost ``intermediate_tables`` began.
_intermediate: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


@contextmanager
def intermediate_tables(spark: SparkSession):
    """Delete the tables that ``materialize`` writes inside this block when it ends.

    For jobs whose result is stored elsewhere by then.  In nested blocks, the outermost
    one deletes.
    """
    if _intermediate.get() is not None:
        yield
        return
    token = _intermediate.set([])
    try:
        yield
    finally:
        for path in _intermediate.get():
            p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
        _intermediate.reset(token)


def cut(df: DataFrame) -> DataFrame:
    """Cut lineage: ``materialize`` under a generic label (use with ``DataFrame.transform``)."""
    return materialize(df, "stage")
