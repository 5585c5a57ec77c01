"""Shared storage locations for written tables, checkpoints and stream state.

Jobs that write intermediate or output tables put them under the folder named
by the session's ``spark.checkpoint.dir``. On a cluster that folder lives on
shared storage, so written tables and stream checkpoints survive the loss of
any executor. A local session without the setting gets a fresh temporary
folder; a cluster session without it is an error, because a machine-local
folder is not visible to every executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_RUN_ID = uuid.uuid4().hex[:12]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if a local session lacks one."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "written tables and checkpoints survive executor loss"
        )
    local = tempfile.mkdtemp(prefix="stratus-ckpt-")
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's tables under the shared checkpoint folder.

    Folders are namespaced by a run id drawn once per Python process, so two
    runs never write into each other's folders while repeated calls in the
    same run reuse (and replace) their own output.
    """
    root = checkpoint_root(spark)
    return "/".join([root, "stratus", _RUN_ID, *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """Like :func:`work_dir` but unique per call, for checkpoints of one-off runs."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:8])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be handed to Python file APIs."""
    return path[5:] if path.startswith("file:") else path


def ensure_local_parent(path: str) -> None:
    """Create the parent folder of a local path (no-op for remote schemes)."""
    if "://" in path and not path.startswith("file:"):
        return
    os.makedirs(os.path.dirname(local_path(path)) or ".", exist_ok=True)
