"""Size thresholds at which jobs switch execution strategy. None of them affects results.

Each is a session setting, so ``--conf spark.voltledger.maxBroadcastBytes=268435456`` tunes the
library for a cluster with larger executors.
"""

import math
from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """An integer session setting and its default."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit's value in the given session."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Larger lookup tables use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = Limit("spark.voltledger.maxBroadcastBytes", 64 * 2**20)
# Target rows per salt bucket for a skewed key in that shuffle join.
ROWS_PER_SALT = Limit("spark.voltledger.rowsPerSalt", 500_000)
# Larger groups are never sorted or collected in a single task.
MAX_GROUP_ROWS = Limit("spark.voltledger.maxGroupRows", 100_000)
# Target rows per task for steps that hold all their rows in memory.
ROWS_PER_TASK = Limit("spark.voltledger.rowsPerTask", 500_000)
# Maximum on-disk split size for tasks that sort their input, which is far larger in memory.
MAX_SORTED_SPLIT_BYTES = Limit("spark.voltledger.maxSortedSplitBytes", 12 * 2**20)
# A large export skips the shuffle if its files would still average at least this many rows.
MIN_EXPORT_FILE_ROWS = Limit("spark.voltledger.minExportFileRows", 1_000)
# Larger CSV files are read in splits by multiple tasks.
MAX_WHOLE_FILE_BYTES = Limit("spark.voltledger.maxWholeFileBytes", 8 * 2**20)
# Maximum partitions listed in a scan's partition filter; above this, a join is used instead.
MAX_NAMED_PARTITIONS = Limit("spark.voltledger.maxNamedPartitions", 20_000)

# Fewer rows do not justify the overhead of a separate task, even on an idle core.
_MIN_TASK_ROWS = 5_000


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks for a step that holds ``n_rows`` in memory."""
    n_cores = min(spark.sparkContext.defaultParallelism, n_rows // _MIN_TASK_ROWS)
    return max(math.ceil(n_rows / ROWS_PER_TASK.of(spark)), n_cores, 1)


def get_max_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for stages that adaptive query execution does not resize.

    Uses the session's shuffle partition count. If that is unset and dynamic allocation is
    disabled, uses one task per core instead of Spark's default of 200.
    """
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    if (
        configured_partitions
        or spark.conf.get("spark.dynamicAllocation.enabled", "false") == "true"
    ):
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.sparkContext.defaultParallelism
