"""Session-level settings shared by the jobs: size limits and run folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Largest number of rows a lookup side may have before it is broadcast. Lookup
# sides (dictionaries, weights, prefix lists, seed lists) are counted before
# they are broadcast; larger sides fall back to a shuffle join. Sides bounded
# by construction (a window's days, one row per partition) are not counted.
BROADCAST_MAX_ROWS = 2_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    The folder comes from the session (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one gets
    a fresh temporary folder, since there every task runs on this machine.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "likewise writes intermediate tables and checkpoints there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="likewise-checkpoints-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def run_together(*actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions as concurrent jobs and return their results.

    Each action is submitted from its own driver thread, so the scheduler can
    run their stages side by side instead of one job after another. The first
    failure is raised after all actions have finished.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
