"""Session settings and the shared work folder.

Jobs that persist intermediate tables, cut lineage or keep streaming progress write under
the folder named by ``spark.checkpoint.dir``. On a cluster that setting must name shared
storage; a local session without it gets a fresh temporary folder.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = None, app_name: str = "fareflow", **conf) -> SparkSession:
    """A session with the settings the jobs assume: UTC, AQE with skew handling, and JSON
    objects with repeated keys accepted (the last value wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a new temporary folder; a cluster session must set it.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        root = os.path.dirname(current) if current else None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="fareflow-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/fareflow/{name}-{uuid.uuid4().hex[:12]}"


def ship_with_functions(module) -> None:
    """Send a module's Python functions to executors by value.

    Functions that run in Python workers (grouped-state and map-in-pandas functions) are
    pickled together with their module's code, so executors need no installed copy of
    this package.
    """
    from pyspark import cloudpickle
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
