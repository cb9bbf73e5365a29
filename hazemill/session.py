"""Spark session setup, library tuning settings and concurrent execution of actions."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting from the session config. It affects the query plan, never the result."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a lookup table to broadcast.
BROADCAST_BYTES = Setting("spark.hazemill.broadcastBytes", 64 << 20)
# Maximum rows per key that an operator holds in memory at once. Larger groups are split.
GROUP_ROWS = Setting("spark.hazemill.groupRows", 250_000)
# Target average rows per task for in-memory sorting or grouping.
TASK_ROWS = Setting("spark.hazemill.taskRows", 500_000)
# Maximum extract size for a whole-file read. Larger files are split across tasks.
WHOLE_FILE_BYTES = Setting("spark.hazemill.wholeFileBytes", 8 << 20)

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Extracts are a few kilobytes each, far below Spark's default file open cost.
    "spark.sql.files.openCostInBytes": "512k",
    # Listing two months of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # A job or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference counts of active config overrides, keyed by (session, config key).
_override_counts: Counter = Counter()
_override_lock = threading.Lock()


def build_session(
    app_name: str = "hazemill", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default config. Any other session also works."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def preferring(spark: SparkSession, settings: dict[str, object]) -> Iterator[None]:
    """Temporarily apply session settings, skipping any that the user has already set.

    If contexts overlap, e.g. across threads, the first value applies until the last context exits.
    """
    jvm_session = spark._jsparkSession
    acquired_keys = []
    try:
        with _override_lock:
            for key, value in settings.items():
                if not _override_counts[jvm_session, key]:
                    if spark.conf.get(key, None) is not None:
                        continue
                    spark.conf.set(key, str(value))
                _override_counts[jvm_session, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _override_lock:
            for key in acquired_keys:
                _override_counts[jvm_session, key] -= 1
                if not _override_counts[jvm_session, key]:
                    del _override_counts[jvm_session, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small ones do not leave executors idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
