"""Session helpers: settings the library relies on and the shared output folders."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job expects. They are only applied where the session leaves
# them unset, so a cluster's own configuration always wins.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

OUTPUT_DIR_KEY = "parkline.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "parkline") -> SparkSession:
    """A local session for tests and command-line runs, with the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Fill in the library's expected settings where the session has none."""
    for key, value in DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    # Time zone must be UTC: all stored times are wall-clock values.
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def output_root(spark: SparkSession) -> str:
    """Folder for result tables: ``parkline.output.dir`` or the session's warehouse folder."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        root = root.rstrip("/") + "/parkline"
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set under the output root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(output_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Jobs that run Python on executors (grouped pandas state) import this
    package there. On a cluster it is installed on the executors; a local
    session started from another folder is given a zip of it once.
    """
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if not sc.master.startswith("local") or getattr(sc, "_parkline_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    handle, archive = tempfile.mkstemp(prefix="parkline-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    sc._parkline_shipped = True
