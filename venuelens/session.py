"""Session settings sized to the input volume and cluster.

Spark's defaults (200 shuffle partitions, 128 MB file splits) fit neither a
laptop nor a thousand-executor cluster. ``recommended_conf`` derives the SQL
settings from the bytes to read and the cores available; ``apply_conf`` sets
the ones that can change at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024
TARGET_PARTITION_BYTES = 128 * MB


def recommended_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """SQL settings for reading ``input_bytes`` on ``total_cores`` cores.

    * File splits grow with the input so a scan makes a few waves of tasks
      rather than millions of tiny ones (128 MB to 1 GB per split).
    * Shuffle partitions follow the cores, not the input: the aggregates combine
      rows before they shuffle, and adaptive execution coalesces small partitions
      and splits skewed ones. A stream fixes this number in its state.
    * Small dimension tables are broadcast only up to 64 MB.
    """
    cores = max(1, int(total_cores))
    split = min(1024 * MB, max(target_partition_bytes, math.ceil(input_bytes / (cores * 4))))
    partitions = 3 * cores
    return {
        "spark.sql.files.maxPartitionBytes": str(split),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
    }


def apply_conf(spark: SparkSession, conf: dict[str, str]) -> None:
    """Sets the given SQL settings on a running session."""
    for key, value in conf.items():
        spark.conf.set(key, value)
