"""A Spark session configured the way the fare jobs expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on or benefit from; callers may override any of them.
RECOMMENDED_CONF: dict[str, str] = {
    # Audit times are UTC instants; flight times are zone-less wall clocks.
    "spark.sql.session.timeZone": "UTC",
    # Arithmetic overflow and bad casts raise instead of turning into NULL;
    # the parsers use try_cast where NULL is the intended result.
    "spark.sql.ansi.enabled": "true",
    # Runtime re-planning: coalesce small shuffle partitions, split skewed
    # join partitions (hot airlines, routes, batches or files), and broadcast
    # a join side only once its measured size is known to be small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Batch partitions are replaced whole on rerun.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def fare_session(app_name: str = "skyfare", master: str | None = None,
                 conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``.

    On a cluster, ``spark.checkpoint.dir`` must name a folder every executor
    can reach; the jobs cut lineage there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
