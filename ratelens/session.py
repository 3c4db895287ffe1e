"""Spark settings the jobs are designed for, and a session builder that applies them.

* Adaptive execution re-plans at run time: it coalesces small shuffle
  partitions, turns a join into a broadcast once one side is measured small,
  and splits skewed join partitions (a popular country or currency).
* Input splits of landed pages are kept moderate: a page's HTML expands into
  many cell strings while it is parsed, so a split of 64 MiB of Parquet keeps
  a task's working set well inside executor memory.
* Times are interpreted in UTC; fetch and request times are stored without a
  time zone and stay that way.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "ratelens", master: str | None = None, shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` (plus ``extra``) applied.

    ``shuffle_partitions`` is the initial shuffle width; adaptive execution
    coalesces it to the measured data, so on a cluster it is set to a few times
    the total core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
