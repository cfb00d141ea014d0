"""Spark sessions with isolated configuration, so that concurrent tests do not interfere with each other."""

from pyspark.sql import SparkSession

# Disable partition coalescing and broadcast joins so that small inputs are partitioned and shuffled like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_session(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session
