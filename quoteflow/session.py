"""A SparkSession configured the way the quoteflow jobs expect.

- Session time zone UTC (quote times are UTC wall-clock text).
- Adaptive query execution on, with skew-join splitting and partition
  coalescing.
- No broadcast from static size estimates: a Parquet file's size is not a
  bound on its decoded size. Joins are planned as shuffle joins and adaptive
  execution converts one to a broadcast join only when the measured size of
  the shuffled side is under the runtime threshold.
- ``spark.checkpoint.dir`` names the shared folder for lineage cuts and job
  outputs; set it on a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
}


def builder(app_name: str = "quoteflow", master: str | None = None,
            checkpoint_dir: str | None = None, **extra: str) -> SparkSession.Builder:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED.items():
        b = b.config(k, v)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in extra.items():
        b = b.config(k.replace("__", "."), v)
    return b
