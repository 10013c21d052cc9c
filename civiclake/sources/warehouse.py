"""A warehouse of named tables and views, with atomic multi-table commits."""

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at

from civiclake import storage

# Version directories are reused round-robin. A write never overwrites the current version or the previous one, which
# a slow reader may still have open, and old versions do not accumulate.
_RETAINED_VERSIONS = 3


@dataclass(frozen=True)
class _ManifestEntry:
    """Locates a table's data. `patches` maps each replaced value of `column` to the patch number holding its rows."""

    version: int
    schema: str
    column: str | None = None
    patches: dict[str, int] = field(default_factory=dict)


class Warehouse:
    """Stores tables as Parquet directories under `root`, so any session can find them without a metastore.

    The latest manifest in `root/_commits` points to each table's directory. New data is staged elsewhere and becomes
    visible only when a new manifest is committed, so a job that fails earlier has no effect. Assumes a single writer.

    Views store no data: they are query plans registered with the session for use in `spark.sql`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def exists(self) -> bool:
        """Return whether the warehouse root exists."""
        return storage.exists(self.spark, self.root)

    def table_names(self) -> list[str]:
        """Return the sorted names of the committed tables, excluding views."""
        return sorted(self._entries())

    def table(self, name: str) -> DataFrame:
        """Read a committed table."""
        return self.tables([name])[name]

    def tables(self, names: Collection[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables, or all tables by default, from a single consistent snapshot."""
        entries = self._entries()
        if missing := set(names or ()) - entries.keys():
            raise FileNotFoundError(f"{self.root} has no table {min(missing)}.")
        return {
            name: self._read(name, entries[name])
            for name in (entries if names is None else names)
        }

    def register_tables(self) -> None:
        """Register each committed table as a temporary view of the same name for `spark.sql`."""
        for name, df in self.tables().items():
            self.replace_view(name, df)

    def replace_view(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace the temporary view `name` and return `df`."""
        df.createOrReplaceTempView(name)
        return df

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the committed table."""
        return self.replace_tables({name: df})[name]

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Atomically replace `tables` and return the committed versions. If any write fails, none is replaced."""
        draft = self.draft(tables)
        self.commit(draft)
        return draft.tables

    def draft(self, tables: Mapping[str, DataFrame]) -> "Draft":
        """Stage new versions of `tables` alongside the current ones. Readers see them only after `commit`."""
        versions = {name: entry.version for name, entry in self._entries().items()}
        entries = {
            name: _ManifestEntry(
                (versions.get(name, -1) + 1) % _RETAINED_VERSIONS, df.schema.toDDL()
            )
            for name, df in tables.items()
        }

        def stage_table(name: str) -> DataFrame:
            tables[name].write.parquet(
                self._folder(name, entries[name]), mode="overwrite"
            )
            return self._read(name, entries[name])

        return Draft(
            dict(
                zip(
                    tables,
                    storage.run_concurrently(self.spark, stage_table, tables),
                    strict=True,
                )
            ),
            entries,
        )

    def commit(self, draft: "Draft", only: Collection[str] | None = None) -> None:
        """Publish all tables of the latest draft, or just those listed in `only`, as the current versions."""
        self._commit(
            {
                name: entry
                for name, entry in draft.entries.items()
                if only is None or name in only
            }
        )

    def replace_rows(
        self, name: str, column: str, values: Collection, df: DataFrame
    ) -> DataFrame:
        """Replace the rows whose `column` is in `values` with `df` and return the updated table.

        Files holding other rows are not rewritten. `column` must stay the same until the table is next fully replaced.
        """
        entry = self._entries()[name]
        if entry.column not in (None, column):
            raise ValueError(
                f"Rows of {name} were last replaced by {entry.column}, not by {column}."
            )
        patch = next(
            number for number in count(1) if number not in entry.patches.values()
        )
        df.write.parquet(self._folder(name, entry, patch), mode="overwrite")
        patches = entry.patches | dict.fromkeys(map(str, values), patch)
        self._commit({name: replace(entry, column=column, patches=patches)})
        return self.table(name)

    def _folder(self, name: str, entry: _ManifestEntry, patch: int = 0) -> str:
        return f"{self.root}/{name}/version-{entry.version}" + (
            f"-patch-{patch}" if patch else ""
        )

    def _read(self, name: str, entry: _ManifestEntry) -> DataFrame:
        def scan(patch: int) -> DataFrame:
            return self.spark.read.schema(entry.schema).parquet(
                self._folder(name, entry, patch)
            )

        if not entry.patches:
            return scan(0)
        patch_by_value = create_map(
            *(lit(item) for pair in entry.patches.items() for item in pair)
        )
        current = coalesce(
            try_element_at(patch_by_value, col(entry.column).cast("string")), lit(0)
        )
        return reduce(
            DataFrame.union,
            (
                scan(patch).where(current == patch)
                for patch in {0, *entry.patches.values()}
            ),
        )

    def _commit_names(self) -> list[str]:
        return storage.list_file_names(self.spark, f"{self.root}/_commits")

    def _entries(self) -> dict[str, _ManifestEntry]:
        commits = self._commit_names()
        manifest = (
            json.loads(
                storage.read_text(self.spark, f"{self.root}/_commits/{commits[-1]}")
            )
            if commits
            else {}
        )
        return {name: _ManifestEntry(**fields) for name, fields in manifest.items()}

    def _commit(self, changes: Mapping[str, _ManifestEntry]) -> None:
        manifest = {
            name: asdict(entry)
            for name, entry in {**self._entries(), **changes}.items()
        }
        commit_id = (
            max(
                (int(name.removesuffix(".json")) for name in self._commit_names()),
                default=0,
            )
            + 1
        )
        storage.write_text(
            self.spark,
            f"{self.root}/_commits/{commit_id:010d}.json",
            json.dumps(manifest, indent=2),
        )


@dataclass(frozen=True)
class Draft:
    """Staged tables that are fully written but not yet committed to the warehouse."""

    tables: dict[str, DataFrame]
    entries: dict[str, _ManifestEntry]
