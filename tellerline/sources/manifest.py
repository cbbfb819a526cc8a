"""The manifest file, which lists the data folders of each table in a target."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerline.scale.joins import union_all
from tellerline.sources.files import Location
from tellerline.sources.parquet import create_empty_table, export_path, read_parquet
from tellerline.sources.schema import TOMBSTONE_COLUMN, Table

_MANIFEST_FOLDER = "_manifests"


@dataclass
class Manifest:
    """A snapshot of a target's committed state."""

    # The folder of exports and feeds. Tables that no step has written are read from here.
    exports: str
    version: int = 0
    # The version at which the tables were last reset.
    origin: int = 0
    # The data folders and patch folders of each table, oldest first.
    parts: dict[str, list[str]] = field(default_factory=dict)
    patches: dict[str, list[str]] = field(default_factory=dict)
    # The highest key ever assigned in each table, and the progress of each stream.
    marks: dict[str, int] = field(default_factory=dict)
    # Finished steps, each mapped to its report path, if any.
    steps: dict[str, str | None] = field(default_factory=dict)

    @classmethod
    def of(cls, folder: Location) -> Manifest:
        """Load the folder's latest manifest. A folder without one is treated as raw exports."""
        manifest_folder = folder / _MANIFEST_FOLDER
        names = [name for name in manifest_folder.names() if name.endswith(".json")]
        return (
            cls(**json.loads((manifest_folder / max(names)).read_text()))
            if names
            else cls(folder.uri)
        )

    def publish(self, folder: Location) -> None:
        """Write this as the latest manifest. Fails if another writer committed the same version."""
        location = folder / f"{_MANIFEST_FOLDER}/{self.version:010d}.json"
        location.publish_text(json.dumps(asdict(self), indent=1))

    def folders(self, table: Table) -> list[str]:
        """Return the table's data paths, excluding patches."""
        export_paths = [] if table.starts_empty else [export_path(self.exports, table)]
        return self.parts.get(table.name, export_paths)

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the table's current rows, with patches applied."""
        base_path, *appended_paths = self.folders(table) or [None]
        df = (
            read_parquet(spark, table, base_path)
            if base_path
            else create_empty_table(spark, table)
        )
        if appended_paths:
            # The first part may be a raw export, whose schema can differ from that of later parts.
            df = df.unionByName(read_parquet(spark, table, *appended_paths))
        patches = [
            spark.read.parquet(path) for path in self.patches.get(table.name, [])
        ]
        return apply_patches(df, table, patches) if patches else df


def apply_patches(df: DataFrame, table: Table, patches: list[DataFrame]) -> DataFrame:
    """Apply the patches' upserts and deletes to ``df`` in order, matching on the primary key."""
    cast_exprs = [
        f"CAST({column.name} AS {column.type}) AS {column.name}"
        for column in table.fields
    ]
    unchanged_df = df.join(union_all(patches), table.key_columns, "left_anti")
    upserts_df = (
        merge_patches(table, patches)
        .filter(~F.col(TOMBSTONE_COLUMN))
        .selectExpr(*cast_exprs)
    )
    return unchanged_df.select(*table.columns).unionByName(upserts_df)


def merge_patches(table: Table, patches: list[DataFrame]) -> DataFrame:
    """Merge patches, given oldest first, keeping the latest change for each key."""
    changes_df = union_all(
        patch.withColumn("age", F.lit(i)) for i, patch in enumerate(patches)
    )
    return (
        changes_df.groupBy(*table.key_columns)
        .agg(
            F.max_by(F.struct(*table.value_columns, TOMBSTONE_COLUMN), "age").alias(
                "newest"
            )
        )
        .select(*table.key_columns, "newest.*")
    )
