"""Session helper for local runs and tests.

On a cluster, use the session the platform provides; this helper only fills in
settings that are unset, such as a checkpoint folder for a single machine.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(checkpoint_dir: str, cores: int = 8, shuffle_partitions: int = 8,
                  event_log_dir: str | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("siteplan")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.checkpoint.dir", checkpoint_dir)
    )
    if event_log_dir:
        builder = builder.config("spark.eventLog.enabled", "true").config("spark.eventLog.dir", event_log_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


_SHIPPED: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Make a session ready for the jobs: a checkpoint folder and the package on executors."""
    import tempfile

    from siteplan.sources.tables import checkpoint_root

    checkpoint_root(spark)
    app = spark.sparkContext.applicationId
    if app not in _SHIPPED:
        ship_package(spark, tempfile.mkdtemp(prefix="run-"))
        _SHIPPED.add(app)


def ship_package(spark: SparkSession, workdir: str) -> str:
    """Zip this package into ``workdir`` and add it to the executors' Python path.

    Pandas UDFs run library helpers on the executors, so the package must be
    importable there; this is what ``spark-submit --py-files`` does.
    """
    import os
    import zipfile

    import siteplan

    root = os.path.dirname(os.path.abspath(siteplan.__file__))
    target = os.path.join(workdir, "siteplan.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    spark.sparkContext.addPyFile(target)
    return target
