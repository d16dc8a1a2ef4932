"""Session settings sized to the input, so that scan splits and shuffle
partitions fit executor memory at any scale.

The jobs aggregate map-side, so most shuffles carry a few rows per group and
task.  The ones that carry rows (a side table above the broadcast bound,
the repeat and distinct-row counts, the model fits) move about as many bytes
as they read, so the shuffle partition count follows the input size:

* scan splits of ``split_bytes`` (``spark.sql.files.maxPartitionBytes``);
* an initial shuffle partition count of input bytes / ``shuffle_bytes``,
  a multiple of the cores and at least two waves, which adaptive execution
  then coalesces to ``shuffle_bytes`` per partition where the data is
  smaller (a summary of a few hundred groups ends in one partition);
* adaptive skew handling, which splits a join partition much larger than
  the median, such as the one holding a zone or base with a third of the
  trips.

Settings passed when the application was launched (``--conf``) win: they
are never overridden.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MIB = 1024 * 1024

# Scan split and target shuffle partition sizes.  128 MiB splits are
# Spark's default; 256 MiB shuffle partitions keep the task count of a
# 100 TB shuffle in the hundreds of thousands, not millions.
SPLIT_BYTES = 128 * MIB
SHUFFLE_BYTES = 256 * MIB


def shuffle_partitions(input_bytes: int, cores: int, shuffle_bytes: int = SHUFFLE_BYTES) -> int:
    """Initial shuffle partitions for ``input_bytes`` of input on ``cores``
    task slots: one per ``shuffle_bytes``, rounded up to whole waves, and at
    least two waves so every slot has work."""
    if cores < 1:
        raise ValueError("cores must be at least 1")
    wanted = max(math.ceil(max(int(input_bytes), 0) / shuffle_bytes), 2 * cores)
    return math.ceil(wanted / cores) * cores


def scale_settings(input_bytes: int, cores: int, split_bytes: int = SPLIT_BYTES,
                   shuffle_bytes: int = SHUFFLE_BYTES) -> dict[str, str]:
    """Spark SQL settings for reading ``input_bytes`` of Parquet on a cluster
    with ``cores`` task slots in all."""
    parts = shuffle_partitions(input_bytes, cores, shuffle_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": str(int(split_bytes)),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        # Coalesce to the advisory size rather than to the core count, so
        # partitions stay large enough to be worth a task.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(int(shuffle_bytes)),
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int, cores: int | None = None,
                         split_bytes: int = SPLIT_BYTES, shuffle_bytes: int = SHUFFLE_BYTES) -> dict[str, str]:
    """Set ``scale_settings`` on the session, except those given at launch.

    ``cores`` defaults to the session's default parallelism (the task slots
    of the executors present).  Returns the settings applied."""
    slots = cores or spark.sparkContext.defaultParallelism
    launched = spark.sparkContext.getConf()
    applied = {}
    for key, value in scale_settings(input_bytes, slots, split_bytes, shuffle_bytes).items():
        if not launched.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
