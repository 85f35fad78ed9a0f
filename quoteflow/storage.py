"""Where jobs write: output folders under the cluster's shared checkpoint folder.

Jobs that land data (order messages, archives, rule tables, stream
checkpoints) take explicit paths. The query helpers that return a
DataFrame read back what they wrote under a fresh folder inside
``spark.checkpoint.dir``, the shared folder the cluster names for
lineage-cutting writes. Only a local session without that setting gets a
private temporary folder, which is then registered as its checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    On a cluster the folder must be configured; a local session without one
    gets a new temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF, None)
    if not root:
        try:
            root = spark.conf.get(_CONF)
        except Exception:
            root = None
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="quoteflow-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_if_present(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame | None:
    """Read a Parquet table, or None if nothing was ever written to ``path``.

    Only a missing path counts as absent; a table that can't be read raises.
    """
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
