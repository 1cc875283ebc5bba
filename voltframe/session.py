"""Session helpers: a tuned local session for tests and the shared work folder."""

from __future__ import annotations

import re
import sys
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every voltframe job relies on: AQE for runtime re-planning and skew
# splitting, UTC as the session zone so no expression depends on the
# machine's zone, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "voltframe") -> SparkSession:
    """A local session with the recommended settings (for tests and small runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs that store tables, checkpoints or streaming state write below it, so
    every executor sees the same files and lost executors can be recomputed.
    Where the setting is missing, a session on one machine gets a new temporary
    folder; on a cluster the jobs stop, since executors share no such folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        path = tempfile.mkdtemp(prefix="voltframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the shared folder only when the session names none
    (``spark.checkpoint.dir`` cannot be changed on a running session, so the
    fallback is set on the SparkContext)."""
    sc = spark.sparkContext
    if not spark.conf.get("spark.checkpoint.dir", None) and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(fallback)
    return shared_dir(spark)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/voltframe/{job}/{uuid.uuid4().hex}"


def ship_by_value(*module_names: str) -> None:
    """Serialize functions of these modules by value into Python tasks.

    Grouped pandas functions call helpers of this package; shipping them by
    value means executors need only PySpark, pandas and NumPy installed, not
    this package.
    """
    from pyspark import cloudpickle

    for name in module_names:
        module = sys.modules.get(name)
        if module is not None and name not in _SHIPPED:
            cloudpickle.register_pickle_by_value(module)
            _SHIPPED.add(name)


_SHIPPED: set[str] = set()
