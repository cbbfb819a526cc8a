"""Checkpoint intermediate results to shared storage so they survive executor loss.

Writing a DataFrame and reading it back truncates its lineage. Unlike ``checkpoint()``, it also
computes the DataFrame only once, allows column pruning, and gives the planner its actual size.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from queue import Empty, SimpleQueue
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tellerline.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Options = Mapping[str, str] | None

_OBSERVATION_TIMEOUT_SECONDS = 30
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_app_folders: dict[str, str] = {}
_app_folders_lock = threading.Lock()
_active_scope: ContextVar["Scope | None"] = ContextVar("pins", default=None)


class MaterializedFrame:
    """A DataFrame written to a new folder, with its row count and metrics collected on write.

    ``frame`` reads the data back, and ``materialized[name]`` returns the named metric. ``options``
    are passed to the Parquet writer.
    """

    def __init__(
        self, rows: DataFrame, path: str, options: Options = None, /, **metrics: Column
    ):
        self._aggregates = [
            F.count("*").alias("rows"),
            *(m.alias(n) for n, m in metrics.items()),
        ]
        self._observation = Observation()
        observed_df = rows.observe(self._observation, *self._aggregates)
        observed_df.write.options(**(options or {})).parquet(path)
        self.path = path
        self.frame = rows.sparkSession.read.schema(rows.schema).parquet(path)

    @cached_property
    def metrics(self) -> dict[str, Any]:
        # Observations arrive via Spark's listener bus, which drops events when it falls behind,
        # so recompute the metrics on timeout.
        queue: SimpleQueue[dict[str, Any]] = SimpleQueue()
        threading.Thread(
            target=lambda: queue.put(self._observation.get), daemon=True
        ).start()
        try:
            return queue.get(timeout=_OBSERVATION_TIMEOUT_SECONDS)
        except Empty:
            return self.frame.agg(*self._aggregates).first().asDict()

    @property
    def rows(self) -> int:
        return self.metrics["rows"]

    def __getitem__(self, metric: str) -> Any:
        return self.metrics[metric]


class Pin(MaterializedFrame):
    """A DataFrame checkpointed to its own scratch folder."""

    def __init__(self, rows: DataFrame, options: Options = None, /, **metrics: Column):
        super().__init__(
            rows,
            new_scratch_path(rows.sparkSession),
            options or _COMPRESSION_OPTIONS,
            **metrics,
        )

    def release(self) -> None:
        """Delete the checkpoint folder. No action may read ``frame`` afterwards."""
        Location(self.frame.sparkSession, self.path).remove()


def pin(rows: DataFrame, options: Options = None, /, **metrics: Column) -> Pin:
    """Eagerly checkpoint ``rows`` to shared storage and register it with any active scope."""
    checkpoint = Pin(rows, options, **metrics)
    if (scope := _active_scope.get()) is not None:
        scope.pins.append(checkpoint)
    return checkpoint


def read_checkpoints(checkpoints: Sequence[Pin]) -> DataFrame:
    """Read several checkpoints with the same schema in a single scan."""
    first_df = checkpoints[0].frame
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(c.path for c in checkpoints)
    )


class Scope:
    """Tracks the checkpoints created in a ``temporary_pins`` block.

    Calling the scope with a checkpoint retains it, passing ownership to the parent scope, if any.
    """

    def __init__(self, parent: "Scope | None"):
        self.pins: list[Pin] = []
        self._outer = parent

    def __call__(self, checkpoint: Pin) -> Pin:
        self.pins.remove(checkpoint)
        if self._outer is not None:
            self._outer.pins.append(checkpoint)
        return checkpoint

    def everything(self) -> None:
        """Retain all checkpoints currently in this scope."""
        for checkpoint in list(self.pins):
            self(checkpoint)


@contextmanager
def temporary_pins() -> Iterator[Scope]:
    """Delete the checkpoints created in this context on exit, unless they were retained."""
    scope = Scope(_active_scope.get())
    token = _active_scope.set(scope)
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        for checkpoint in scope.pins:
            checkpoint.release()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _app_folders_lock:
        if app_id not in _app_folders:
            folder = (
                Location(spark, get_shared_folder(spark))
                / f"tellerline-{uuid.uuid4().hex}"
            )
            folder.create_until_exit()
            _app_folders[app_id] = folder.uri
    return f"{_app_folders[app_id]}/{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()
