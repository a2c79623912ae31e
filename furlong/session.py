"""Spark session settings and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "furlong.warehouse.dir"
ROOT_CONF = "furlong.checkpoint.root"


def build_session(master: str | None = None, app: str = "furlong", shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session with AQE on, the UI off and UTC time, for jobs and tests."""
    b = SparkSession.builder.appName(app)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    if master:
        b = b.master(master)
    b = (b.config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.streaming.stateStore.providerClass",
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.sql.legacy.javaCharsets", "true"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir (or set on the
    context); only in local mode, when none is set, a stable local folder."""
    resolved = spark.conf.get(ROOT_CONF, None)
    if resolved:
        return resolved
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
        # Local mode only: the one machine is the whole cluster, and a stable folder lets
        # trained models be reused across runs.
        root = os.path.join(tempfile.gettempdir(), "furlong-checkpoints")
        os.makedirs(root, exist_ok=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    spark.conf.set(ROOT_CONF, root)
    return root


def warehouse(spark: SparkSession) -> str:
    """Root folder for tables the jobs write: furlong.warehouse.dir, else beside the checkpoints."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = checkpoint_root(spark).rstrip("/") + "/furlong-tables"
        spark.conf.set(WAREHOUSE_CONF, root)
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the warehouse for one run of a job."""
    return f"{warehouse(spark).rstrip('/')}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared warehouse and read it back: what reads it more than once doesn't
    compute it again, and it survives the loss of the executors that computed it."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def large(df: DataFrame) -> DataFrame:
    """Marks one side of a join as too large to be sent whole to the driver and every executor.

    Spark judges a stored table by its compressed files, which may be a hundredth of its rows in memory."""
    return df.hint("merge")


def job_path(spark: SparkSession, name: str, root: str) -> str:
    """The folder under the warehouse that all runs of a job over one data folder share."""
    return f"{warehouse(spark).rstrip('/')}/{name}/{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for Arrow batch kernels), once per context.

    The package is zipped beside the warehouse when that is a local folder, else on the
    driver, and added with addPyFile, which copies it to every executor.
    """
    import furlong

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(furlong.__file__))
    base = warehouse(spark)
    local = base.startswith("/") or base.startswith("file:")
    folder = (base.replace("file:", "", 1) if local else tempfile.mkdtemp(prefix="furlong-pkg-"))
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"furlong-{uuid.uuid4().hex[:8]}.zip")
    import zipfile
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        for dirpath, _, files in os.walk(pkg):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
