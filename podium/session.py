"""Session settings and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators are written against: ANSI mode, UTC clock, adaptive
# execution with skew-join splitting and coalescing of small shuffle outputs.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "podium",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder in which jobs stage tables and cut long lineages.

    This is ``spark.checkpoint.dir``, or else the folder already set with
    ``setCheckpointDir``.  Executors and the driver must all reach it, so
    only a local session, where they are one process, gets a fresh temporary
    folder when neither is set; any other session fails with a clear message.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if current.isEmpty():
            sc.setCheckpointDir(root)
        return root
    if current.isDefined():
        return current.get()
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="podium-ckpt-")
    sc.setCheckpointDir(root)
    return root


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Jobs that run Python on executors (decoding, scoring, model fitting)
    call this; it zips the package and adds it with ``addPyFile``, which
    Spark distributes to every executor.
    """
    import pathlib
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = pathlib.Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="podium-code-")
    archive = pathlib.Path(folder) / "podium.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(pkg.rglob("*.py")):
            zf.write(f, str(f.relative_to(pkg.parent)))
    sc.addPyFile(str(archive))
    _SHIPPED.add(key)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint root for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(spark: SparkSession, name: str) -> str:
    """Where a job keeps the stored table ``name``: below the setting spark.podium.tables, or else in the shared folder."""
    root = spark.conf.get("spark.podium.tables", None) or f"{checkpoint_root(spark).rstrip('/')}/tables"
    return f"{root.rstrip('/')}/{name}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the checkpoint root and read it back.

    What follows starts from the stored rows: it survives lost executors and
    does not run the steps before it again.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


__all__ = ["RECOMMENDED_CONF", "build_session", "checkpoint_root", "scratch_path",
           "ship_package", "stage", "table_path"]
