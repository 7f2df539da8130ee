"""Upserts and deletes on plain Parquet, which does not support MERGE."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructType

from farelake import folders
from farelake.operators.ordering import last_per_key
from farelake.sources.tables import empty_dataframe

_MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one row per key. Key matching is null-safe.

    Each merge writes only the changed rows to a new version directory, and commits by writing a
    manifest of the live versions. Merges are therefore atomic and idempotent, and files never
    change while being read.

    `part` is a SQL partition expression over the key that yields numbers or dates. Partitions can
    be read separately, and each is compacted independently once it has more than `max_change_sets`
    live versions. If `schema` is given, the table reads as empty before its first merge.
    """

    spark: SparkSession
    path: str
    key: list[str]
    schema: StructType | None = None
    part: str | None = None
    max_change_sets: int = 24

    def exists(self) -> bool:
        """Return whether at least one merge has been committed."""
        return bool(self._manifest())

    def parts(self) -> list[str]:
        """Return the names of the stored partitions."""
        return list(self._manifest().get("live", {}))

    def parts_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows of `df` belong to."""
        return [row[0] for row in df.select(self._part_name()).distinct().collect()]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of all or the given partitions; later merges do not affect it."""
        manifest = self._manifest()
        if not manifest and not self.schema:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        if not manifest:
            return empty_dataframe(self.spark, self.schema)
        live = manifest["live"]
        selected = live if partitions is None else live.keys() & partitions
        part_paths = [
            [f"{self.path}/{name}/part={part}" for name in live[part]]
            for part in selected
        ]
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        df = reader.parquet(*(paths[0] for paths in part_paths))
        if change_paths := [path for paths in part_paths for path in paths[1:]]:
            changes_df = latest_df = reader.parquet(*change_paths)
            if any(paths[2:] for paths in part_paths):
                latest_df = last_per_key(changes_df, self.key, ["_version"])
            join_condition = [
                df[name].eqNullSafe(changes_df[name]) for name in self.key
            ]
            df = df.join(changes_df, join_condition, "left_anti").unionByName(latest_df)
        return df.filter(~col("_deleted")).drop("_version", "_deleted")

    def merge(self, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Apply `upserts` and delete the keys in `deletes`. Keys must be unique across both."""
        projected_df = upserts.select(self.schema.names) if self.schema else upserts
        changes_df = projected_df.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones_df = deletes.select(*self.key, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("part", self._part_name())
        live = self._commit(
            changes_df.hint("rebalance", "part") if self.part else changes_df
        )
        if to_compact := [
            part
            for part, versions in live.items()
            if len(versions) > self.max_change_sets
        ]:
            meta_cols = {"_deleted": lit(False), "part": self._part_name()}
            # Sort by key so that selective reads can skip most of a partition.
            self._commit(
                self.read(to_compact).withColumns(meta_cols).sort("part", *self.key),
                to_compact,
            )

    def _part_name(self) -> Column:
        return coalesce(expr(self.part or "'all'").cast("string"), lit("none"))

    def _commit(
        self, df: DataFrame, replaced_partitions: Iterable[str] = ()
    ) -> dict[str, list[str]]:
        """Commit a new version and return each partition's live versions, oldest first."""
        version = int(max(self._folder_names(), default=0)) + 1
        dir_name = f"{version:09d}"
        df = df.withColumn("_version", lit(version))
        df.write.partitionBy("part").parquet(f"{self.path}/{dir_name}")

        manifest = self._manifest() or {
            "schema": df.drop("part").schema.jsonValue(),
            "live": {},
        }
        for part in replaced_partitions:
            del manifest["live"][part]
        for entry in folders.list_dir(self.spark, f"{self.path}/{dir_name}"):
            if entry.startswith("part="):
                manifest["live"].setdefault(entry.removeprefix("part="), []).append(
                    dir_name
                )
        folders.write_text(
            self.spark, f"{self.path}/{dir_name}/{_MANIFEST_FILE}", json.dumps(manifest)
        )
        return manifest["live"]

    def _folder_names(self) -> list[str]:
        return [
            name for name in folders.list_dir(self.spark, self.path) if name.isdigit()
        ]

    def _manifest(self) -> dict:
        for name in reversed(self._folder_names()):
            if folders.exists(
                self.spark, path := f"{self.path}/{name}/{_MANIFEST_FILE}"
            ):
                return json.loads(folders.read_text(self.spark, path))
        return {}
