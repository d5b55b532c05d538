"""Session helpers: a sane local session and the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "txnspark") -> SparkSession:
    """Build (or reuse) a local session configured like the library expects.

    Cluster deployments pass their own session; this is for the command line,
    notebooks and tests.  Times carry no zone, so the session zone is UTC.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("TXNSPARK_DRIVER_MEMORY", "16g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs keep checkpoints and intermediate tables.

    This is the cluster's ``spark.checkpoint.dir``.  When the session has none
    (a bare local session) a folder beside the session's warehouse is
    registered as the checkpoint folder.  A cluster whose warehouse is a local
    path has to set it, as its machines would not see each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            if not sc.master.startswith("local") and warehouse.startswith(("file:", "/")):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            current = warehouse.rstrip("/") + "/_txnspark_work"
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it names."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the working root for one run of a job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``txnspark`` importable in the Python workers.

    Jobs that run Python on executors (``mapInPandas`` scans) need the
    package there.  Clusters that install it can turn this off with
    ``spark.txnspark.shipPackage=false``; otherwise the package is zipped once
    per application into the shared working root (through Hadoop's file
    system API, so any cluster file system works) and added with
    ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or spark.conf.get("spark.txnspark.shipPackage", "true") == "false":
        return
    import io
    import pathlib
    import zipfile

    root = pathlib.Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(root.rglob("*.py")):
            zf.write(f, f.relative_to(root.parent).as_posix())
    target = f"{work_root(spark)}/_pyfiles/txnspark-{app}-{uuid.uuid4().hex[:8]}.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
