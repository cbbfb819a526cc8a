"""Atomic, restartable output: all tables written by a job become visible together or not at all.

A job reads exports and feeds from a *source* folder and writes to a *target* folder. Each attempt
writes new folders, ``<target>/<table>/<attempt>``, and then commits a manifest listing the current
folders of each table. Nothing is overwritten, so an interrupted run leaves the previous tables
readable, and a restart skips any step already recorded in the manifest.

Jobs that share a target see each other's results. A target supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from copy import deepcopy
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerline.scale import scratch
from tellerline.scale.joins import lookup
from tellerline.scale.parallel import concurrently
from tellerline.sources.files import Location
from tellerline.sources.manifest import Manifest, merge_patches, apply_patches
from tellerline.sources.parquet import export_path, read_parquet, stream_parquet
from tellerline.sources.schema import TOMBSTONE_COLUMN, Table

# Maximum number of parts per log table and patches per table. Beyond these limits, the newest and
# smallest are compacted, so reads and writes stay cheap regardless of the number of steps.
MAX_PARTS = 16
MAX_PATCHES = 8

StepFunction = Callable[["Step"], None]


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read tables from a folder of exports, or from the target of earlier jobs."""
    manifest = Manifest.of(Location(spark, folder))
    return concurrently(
        spark, [partial(manifest.read, spark, table) for table in tables]
    )


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table from a folder of exports, or from the target of earlier jobs."""
    return read_tables(spark, folder, table)[0]


class Books:
    """The bank's tables: the exports in ``source``, overlaid with the commits in ``target``.

    Without a target, results go to a scratch folder that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, source: str, target: str | None = None):
        self.spark = spark
        self.target = Location(spark, target or scratch.new_scratch_path(spark))
        source_manifest = Manifest.of(Location(spark, source))
        target_manifest = Manifest.of(self.target)
        self._manifest = (
            replace(target_manifest, exports=source_manifest.exports)
            if target_manifest.version
            else source_manifest
        )
        self._given = source_manifest
        self._scans: dict[Table, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the last committed step."""
        if table not in self._scans:
            self._scans[table] = self._manifest.read(self.spark, table)
        return self._scans[table]

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Read several tables, listing their files concurrently."""
        return concurrently(self.spark, [partial(self.read, table) for table in tables])

    def log_versions(self, log_table: Table) -> tuple[DataFrame, DataFrame]:
        """Return a log's source and current versions, pruning shared files' rows where possible."""
        before_df = self._given.read(self.spark, log_table)
        after_df = self.read(log_table)
        old_parts = self._given.folders(log_table)
        new_parts = self._manifest.folders(log_table)
        if (
            new_parts[: len(old_parts)] != old_parts
            or log_table.name in self._given.patches | self._manifest.patches
        ):
            return before_df, after_df
        added_parts = new_parts[len(old_parts) :]
        added_df = (
            read_parquet(self.spark, log_table, *added_parts)
            if added_parts
            else after_df.limit(0)
        )
        may_differ = F.col(log_table.key) >= F.lit(
            added_df.agg(F.min(log_table.key)).first()[0]
        )
        may_differ |= F.isnull(log_table.key)
        return before_df.filter(may_differ), after_df.filter(may_differ)

    def allow_missing(self, table: Table) -> None:
        """Treat the table as empty if it has been neither written nor exported."""
        if (
            not self.has(table.name)
            and not Location(self.spark, self.export(table)).exists()
        ):
            self._manifest.parts[table.name] = []

    def has(self, name: str) -> bool:
        """Return whether a step has written the named table or report."""
        return name in self._manifest.parts

    def export(self, table: Table) -> str:
        """Return the path of the table's export."""
        return export_path(self._manifest.exports, table)

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed or export as a file stream."""
        return stream_parquet(
            self.spark, table, self._manifest.exports, files_per_batch
        )

    def folders(self, name: str) -> list[str]:
        """Return the current data folders of a written table or report, excluding patches."""
        return list(self._manifest.parts[name])

    def output(self, name: str) -> DataFrame:
        """Read a published output that is not a declared table, such as a report."""
        return self.spark.read.parquet(*self.folders(name))

    def stream_folder(self, name: str) -> str:
        """Return the folder for a stream's checkpoint and state."""
        return f"{self.target.uri}/_streams/{name}-{self._manifest.origin}"

    def mark(self, name: str, default: int | None = None) -> int | None:
        """Return the progress marker recorded by an earlier step, or ``default``."""
        return self._manifest.marks.get(name, default)

    def high_water(self, table: Table) -> int:
        """Return the table's high-water mark: the highest key it has ever held, or 0."""
        recorded_max = self.mark(table.name)
        if recorded_max is not None and self.has(table.name):
            return recorded_max
        stored_max = self.read(table).agg(F.max(table.key)).first()[0]
        return max(
            (mark for mark in (recorded_max, stored_max) if mark is not None), default=0
        )

    def unanswered(self, feed: Table, requests: DataFrame | None = None) -> DataFrame:
        """Return the requests with no outcome yet, reading the feed if ``requests`` is omitted.

        Feeds have at-least-once delivery, so requests that were already applied may arrive again.
        """
        requests = self.read(feed) if requests is None else requests
        if not self.has(feed.outcomes.name):
            return requests
        # Outcomes are written in batches of increasing ``seq``, so this bound prunes most files.
        min_seq = requests.agg(F.min("seq")).first()[0]
        outcomes_df = self.read(feed.outcomes).filter(F.col("seq") >= F.lit(min_seq))
        return lookup(requests, outcomes_df.select("seq"), "seq", "left_anti")

    def delivery(self, *feeds: Table) -> str:
        """Fingerprint the feeds' files, as a run key that distinguishes new input from a retry."""
        return " ".join(
            Location(self.spark, self.export(feed)).fingerprint() for feed in feeds
        )

    def finished(self, name: str, run_key: object) -> bool:
        """Return whether the named step has been committed for a run key, such as a run date."""
        return _step_key(name, run_key) in self._manifest.steps

    def run(self, name: str, step_fn: StepFunction) -> DataFrame | None:
        """Run ``step_fn`` in a new step, commit it and return its report. Runs on every call."""
        step = Step(self, name, deepcopy(self._manifest))
        with scratch.temporary_pins():
            step_fn(step)
            self._manifest = step.commit()
        self._scans = {
            t: df for t, df in self._scans.items() if t.name not in step.touched
        }
        return step.written_report()

    def run_once(
        self, name: str, run_key: object, step_fn: StepFunction
    ) -> DataFrame | None:
        """Run a step idempotently: if already committed for ``run_key``, just return its report."""
        if self.finished(name, run_key):
            report_path = self._manifest.steps[_step_key(name, run_key)]
            return self.spark.read.parquet(report_path) if report_path else None

        def run_and_mark_finished(step: Step) -> None:
            step_fn(step)
            step.finish(name, run_key)

        return self.run(name, run_and_mark_finished)


class Step:
    """Stages the writes of one attempt. None are visible to readers until ``commit``."""

    def __init__(self, books: Books, name: str, manifest: Manifest):
        self.books = books
        self.touched: set[str] = set()
        self._name = name
        self._manifest = replace(manifest, version=manifest.version + 1)
        self._report_path: str | None = None
        self._report_schema: StructType | None = None
        self._writes: list[Callable[[], None]] = []

    def start_afresh(self) -> None:
        """Clear all tables, outcomes and progress from the manifest. No files are deleted."""
        self.touched.update(self._manifest.parts, self._manifest.patches)
        version = self._manifest.version
        self._manifest = Manifest(self._manifest.exports, version, origin=version)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Stage ``df`` as the next version of the table."""
        self.publish(table.name, df.select(*table.columns))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a log. Its first part, which may be the export, is never compacted."""
        parts, df = self._manifest.folders(table), df.select(*table.columns)
        if len(parts) >= MAX_PARTS:
            num_retained = max(self._worth_keeping([[part] for part in parts]), 1)
            df = read_parquet(
                self.books.spark, table, *parts[num_retained:]
            ).unionByName(df)
            parts = parts[:num_retained]
        self._manifest.parts[table.name] = [*parts, self._plan(table.name, df)]

    def patch(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by key, and delete those flagged in ``TOMBSTONE_COLUMN``.

        Only the changed rows are written, so a small batch against a large table stays cheap.
        """
        is_deleted = (
            F.col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else F.lit(False)
        )
        df = df.select(*table.columns, is_deleted.alias(TOMBSTONE_COLUMN))
        base_paths, patch_paths = self._manifest.folders(
            table
        ), self._manifest.patches.get(table.name, [])
        if not base_paths:
            self.replace(table, df.filter(~F.col(TOMBSTONE_COLUMN)))
            return
        if len(patch_paths) >= MAX_PATCHES:
            num_retained = (
                self._worth_keeping([base_paths, *([path] for path in patch_paths)]) - 1
            )
            if num_retained < 0:
                self.replace(table, apply_patches(self.books.read(table), table, [df]))
                return
            df = merge_patches(
                table,
                [*map(self.books.spark.read.parquet, patch_paths[num_retained:]), df],
            )
            patch_paths = patch_paths[:num_retained]
        self._manifest.parts[table.name] = base_paths
        self._manifest.patches[table.name] = [*patch_paths, self._plan(table.name, df)]

    def publish(self, name: str, df: DataFrame) -> str:
        """Stage ``df`` to replace any earlier output of that name, and return its path."""
        return self._point(name, self._plan(name, df))

    def publish_now(self, name: str, df: DataFrame) -> scratch.MaterializedFrame:
        """Like ``publish``, but write immediately so the rows can be counted and read back."""
        return scratch.MaterializedFrame(df, self._point(name, self._new_folder(name)))

    def report(self, df: DataFrame) -> None:
        """Stage ``df`` as the step's report, which is returned again after a restart."""
        self._report_path, self._report_schema = self.publish(self._name, df), df.schema

    def report_now(self, df: DataFrame) -> DataFrame:
        """Like ``report``, but write immediately and return the result for reuse downstream."""
        materialized = self.publish_now(self._name, df)
        self._report_path, self._report_schema = materialized.path, df.schema
        return materialized.frame

    def mark(self, name: str, value: int) -> None:
        """Record a progress marker, such as a high-water mark, in the same commit as the tables."""
        self._manifest.marks[name] = value

    def finish(self, name: str, run_key: object) -> None:
        """Mark the named step as finished for ``run_key`` once this step commits."""
        report_path = self._report_path if name == self._name else None
        self._manifest.steps[_step_key(name, run_key)] = report_path

    def commit(self) -> Manifest:
        """Run the staged writes concurrently, then publish the manifest."""
        concurrently(self.books.spark, self._writes)
        self._manifest.publish(self.books.target)
        return self._manifest

    def written_report(self) -> DataFrame | None:
        """Read the report of a committed step, if it has one."""
        if self._report_path is None:
            return None
        return self.books.spark.read.schema(self._report_schema).parquet(
            self._report_path
        )

    def _worth_keeping(self, layers: list[list[str]]) -> int:
        """Return how many of the oldest layers to exclude from compaction.

        To limit write amplification, stop at a layer over twice the total size of all newer ones.
        """
        sizes = [
            sum(Location(self.books.spark, path).size() for path in layer)
            for layer in layers
        ]
        merged_size = sizes.pop()
        while sizes and sizes[-1] <= 2 * merged_size:
            merged_size += sizes.pop()
        return len(sizes)

    def _point(self, name: str, path: str) -> str:
        self._manifest.parts[name] = [path]
        self._manifest.patches.pop(name, None)
        return path

    def _plan(self, name: str, df: DataFrame) -> str:
        path = self._new_folder(name)
        self._writes.append(partial(df.write.parquet, path))
        return path

    def _new_folder(self, name: str) -> str:
        self.touched.add(name)
        attempt_id = f"v{self._manifest.version}-{uuid.uuid4().hex[:8]}"
        return f"{self.books.target.uri}/{name}/{attempt_id}"


def _step_key(name: str, run_key: object) -> str:
    return f"{name} {run_key}"
