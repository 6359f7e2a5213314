"""SparkSession setup for the CLI and a helper for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str = "shelfcast", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    Set the master, memory and ``spark.checkpoint.dir`` via ``spark-submit`` or ``extra_conf``. The
    library itself works with any session and never modifies its SQL configuration.
    """
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Recording the Python call site of every column expression slows down planning.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(extra_conf or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets small writes use cores that a large write leaves idle. Each action inherits the
    caller's job group, so cancelling that group cancels them all.
    """

    def run_in_session(action: Callable[[], Any]) -> Any:
        spark._jsparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_session), action)
            for action in actions
        ]
        return [future.result() for future in futures]
