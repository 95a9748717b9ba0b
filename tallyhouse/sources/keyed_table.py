"""A Parquet table that supports upserts and deletes by rewriting only the affected files.

Each load or merge writes its new files to a numbered directory, then commits a manifest listing
every file in that version. A failed write has no manifest and leaves the table unchanged.
Reading any version is a plain scan, so filters are pushed down and no shuffle is needed.
"""

import json
import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from functools import reduce
from posixpath import basename
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.operators.aggregates import latest_per_key
from tallyhouse.operators.joins import lookup_join, salted_lookup_join
from tallyhouse.operators.ordered import sort_with_tiebreaker
from tallyhouse.operators.sizes import is_broadcastable
from tallyhouse.operators.skew import HotKeys
from tallyhouse.session import overridden_settings
from tallyhouse.sources import paths
from tallyhouse.sources.parquet import (
    TIMESTAMP_PUSHDOWN_SETTINGS,
    write_partitions_unsorted,
)
from tallyhouse.workspace import ScratchSpace

SMALL_FILE_BYTES = 16 * 1024**2

# The label of the next merge that will change a key.
NEXT_MERGE_COLUMN = "_next_merge"

_TOMBSTONE_COLUMN = "_removed"
_MANIFEST_FILE = "_manifest.json"


@dataclass(frozen=True)
class KeyedTable:
    """A copy-on-write table at ``path`` where the latest change to a key replaces all its rows.

    Changes are ranked by their ``order`` columns rather than by merge time, and deletes are kept
    as tombstones. Merging a duplicate or stale change therefore has no effect. Rows loaded with
    nulls in ``order`` are treated as older than any change.

    Files cover ranges of ``keys``, so list first the key on which changes are most clustered. Once
    there are ``compact_after`` small files, a merge also compacts them.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    order: Sequence[str]
    compact_after: int = 64
    _own_versions: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def load(self, df: DataFrame, *, upcoming: DataFrame | None = None) -> None:
        """Replace the contents of the table with ``df``.

        If ``upcoming`` contains every key that a series of merges will change (see :meth:`merge`),
        the first merge can also use ``announced=True``.
        """
        df = df.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if upcoming is None:
            self._commit(df, "snapshot", kept={})
        else:
            self._load_apart(df, upcoming)

    def merge(
        self,
        changes: DataFrame,
        removed: Column | None = None,
        columns: Sequence[str] = ("*",),
        label: str = "changes",
        *,
        upcoming: DataFrame | None = None,
        announced: bool = False,
    ) -> None:
        """Upsert the keys in ``changes``, or delete them where ``removed`` is true.

        Only ``columns`` are stored. ``label`` names the resulting table version.

        A series of merges with scattered keys would rewrite the whole table every time. To avoid
        that, pass ``upcoming`` with one row per key and the label of its next merge in
        ``NEXT_MERGE_COLUMN``. The first merge lists all keys that later merges change; each later
        merge lists its own keys. Rows for these keys are partitioned by their next merge. Every
        merge after the first then sets ``announced``, and reads and rewrites only the files in its
        own partition. No other write may occur between the merges.
        """
        is_deleted = (
            F.lit(False) if removed is None else F.coalesce(removed, F.lit(False))
        )
        with ScratchSpace(self.spark, "merge") as scratch:
            changes = changes.select(*columns, is_deleted.alias(_TOMBSTONE_COLUMN))
            # Only the affected-file search reads the changes often enough to justify materializing.
            changes = changes if announced else scratch.store(changes)
            schema, files = self._manifest() if self.exists() else (changes.schema, {})
            if announced:
                rewrite_files = {
                    file
                    for file in files
                    if f"/{NEXT_MERGE_COLUMN}={label}/" in unquote(file)
                }
            else:
                search_keys = changes.select(*self.keys)
                if upcoming is not None:
                    known_keys = (
                        self._scan(schema, files).select(*self.keys).union(search_keys)
                    )
                    upcoming = salted_lookup_join(
                        known_keys, upcoming, self.keys, "inner", nulls_match=True
                    )
                    upcoming = scratch.store(upcoming.distinct())
                    search_keys = search_keys.union(upcoming.select(*self.keys))
                rewrite_files = self._files_to_rewrite(schema, files, search_keys)
            existing_df = self._scan(schema, rewrite_files)
            merged_df = self._merged(existing_df, changes)
            if upcoming is not None:
                merged_df = salted_lookup_join(
                    merged_df, upcoming, self.keys, nulls_match=True, probe=existing_df
                )
            is_shuffled = not is_broadcastable(changes.select(*self.keys))
            if is_shuffled or len(rewrite_files) >= self.compact_after:
                merged_df = sort_with_tiebreaker(merged_df, self.keys)
            self._commit(
                merged_df,
                label,
                {name: files[name] for name in files.keys() - rewrite_files},
            )

    def has_merged(self, label: str) -> bool:
        """Return whether a merge with this label has been committed and has not expired."""
        return self._latest(label) is not None

    def compact(self) -> None:
        """Rewrite the whole table, sorted by key."""
        self._commit(
            sort_with_tiebreaker(self._scan(*self._manifest()), self.keys),
            "snapshot",
            kept={},
        )

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest() is not None

    def read(
        self, label: str | None = None, *, without: Collection[str] = ()
    ) -> DataFrame:
        """Read the latest version, or version ``label``. Later merges do not affect the result.

        ``without`` excludes files that the caller has already read with :meth:`read_shared`.
        """
        schema, files = self._manifest(label)
        return self._live_rows(schema, [file for file in files if file not in without])

    def read_shared(self, labels: Sequence[str]) -> tuple[DataFrame, set[str]]:
        """Return the rows and paths of the files shared by all versions in ``labels``."""
        schemas, file_listings = zip(*map(self._manifest, labels), strict=True)
        shared_files = set.intersection(*map(set, file_listings))
        return self._live_rows(schemas[0], sorted(shared_files)), shared_files

    def expire(self, keep: int = 1) -> list[str]:
        """Expire all but the latest ``keep`` versions, along with files that only they reference.

        Files written by this instance are deleted. Files from earlier runs are never deleted;
        their paths are returned so that the storage retention policy can clean them up.
        """
        if keep < 1:
            raise ValueError("The current version cannot expire.")
        folders = self._folders()
        retained = [folder for folder in folders if self._is_committed(folder)][-keep:]
        referenced_files = {
            name for folder in retained for name in self._read_manifest(folder)[1]
        }
        orphan_uris = []
        for folder in folders[: folders.index(retained[0])] if retained else []:
            # The manifest sorts first, so a version cannot be read while it is being deleted.
            for file, _ in paths.list_files_recursive(
                self.spark, paths.resolve(self.path, folder)
            ):
                if f"{folder}/{file}" in referenced_files:
                    continue
                uri = paths.resolve(self.path, folder, file)
                if folder in self._own_versions:
                    fs, file_path = paths.get_file_system(self.spark, uri)
                    fs.delete(file_path, False)
                else:
                    orphan_uris.append(uri)
        return orphan_uris

    def _load_apart(self, df: DataFrame, upcoming: DataFrame) -> None:
        """Load ``df``, partitioning the rows for ``upcoming`` keys by their next merge."""
        with ScratchSpace(self.spark, "load") as scratch:
            if not is_broadcastable(upcoming):
                upcoming = scratch.store(self._due_among(df, upcoming))
            if is_broadcastable(upcoming):
                self._commit(
                    lookup_join(df, upcoming, self.keys, nulls_match=True),
                    "snapshot",
                    {},
                )
                return

            # A join would shuffle every row, so write first and join only the affected files.
            self._commit(df, "snapshot", kept={})
            schema, files = self._manifest()
            rewrite_files = self._files_to_rewrite(schema, files, upcoming)
            existing_df = self._scan(schema, rewrite_files)
            df = salted_lookup_join(existing_df, upcoming, self.keys, nulls_match=True)
            self._commit(
                df,
                "snapshot",
                {name: files[name] for name in files.keys() - rewrite_files},
            )

    def _due_among(self, df: DataFrame, upcoming: DataFrame) -> DataFrame:
        """Filter ``upcoming`` to keys present in ``df``; other keys have no rows to partition.

        Hot keys are known to be present, so their rows skip the join.
        """
        hot_keys = HotKeys.of(df, self.keys)
        existing_keys = df.select(*self.keys).where(~hot_keys.is_hot)
        search_keys = upcoming.where(~hot_keys.is_hot)
        matched_df = lookup_join(
            search_keys, existing_keys, self.keys, "left_semi", nulls_match=True
        )
        return matched_df.union(upcoming.where(hot_keys.is_hot))

    def _files_to_rewrite(
        self, schema: StructType, files: dict[str, int], changes: DataFrame
    ) -> set[str]:
        """Return the files that contain changed keys, plus any small files due for compaction.

        Only key columns are scanned, and only where their ranges overlap those of ``changes``.
        """
        if not files:
            return set()
        candidates_df = self._scan(schema, files).where(self._within_span(changes))
        keys_with_file = candidates_df.select(*self.keys, "_metadata.file_name")
        changed_keys = changes.select(*self.keys).distinct()
        matched_df = salted_lookup_join(
            keys_with_file, changed_keys, self.keys, "left_semi", nulls_match=True
        )
        matched_names = {
            name for (name,) in matched_df.select("file_name").distinct().collect()
        }
        small_files = {file for file, size in files.items() if size < SMALL_FILE_BYTES}
        files_to_compact = (
            small_files if len(small_files) >= self.compact_after else set()
        )
        return files_to_compact | {
            file for file in files if basename(file) in matched_names
        }

    def _within_span(self, changes: DataFrame) -> Column:
        """Build a key-range filter covering all ``changes``, for Parquet min/max pruning."""
        # Collect timestamps as epoch microseconds to avoid time zone ambiguity.
        timestamp_cols = {key for key, dtype in changes.dtypes if dtype == "timestamp"}
        key_exprs = [
            F.unix_micros(key) if key in timestamp_cols else F.col(key)
            for key in self.keys
        ]
        key_ranges = changes.agg(
            *(F.array(F.min(expr), F.max(expr)) for expr in key_exprs)
        ).first()
        conditions = []
        for key, bounds in zip(self.keys, key_ranges, strict=True):
            bounds = [
                F.timestamp_micros(F.lit(bound)) if key in timestamp_cols else bound
                for bound in bounds
            ]
            conditions.append(F.col(key).between(*bounds) | F.isnull(key))
        return reduce(operator.and_, conditions)

    def _merged(self, existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = changes.select(*self.keys).distinct()
        unchanged_df = salted_lookup_join(
            existing_df, changed_keys, self.keys, "left_anti", nulls_match=True
        )
        prior_changes = existing_df.where(F.col(self.order[0]).isNotNull())
        conflicting_df = lookup_join(
            prior_changes, changed_keys, self.keys, "left_semi", nulls_match=True
        )
        latest_df = latest_per_key(
            changes.unionByName(conflicting_df), self.keys, self.order
        )
        return unchanged_df.unionByName(latest_df)

    def _live_rows(self, schema: StructType, files: Collection[str]) -> DataFrame:
        return (
            self._scan(schema, files)
            .where(~F.col(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN)
        )

    def _scan(self, schema: StructType, files: Collection[str]) -> DataFrame:
        if not files:
            return (
                self.spark.range(0)
                .select(F.inline(F.array().cast(ArrayType(schema))))
                .limit(0)
            )
        uris = [paths.resolve(self.path, file) for file in files]
        return self.spark.read.schema(schema).parquet(*uris)

    def _folders(self) -> list[str]:
        return [
            name
            for name in paths.list_names(self.spark, self.path)
            if name[0].isdigit()
        ]

    def _is_committed(self, folder: str) -> bool:
        return paths.exists(
            self.spark, paths.resolve(self.path, folder, _MANIFEST_FILE)
        )

    def _latest(self, label: str | None = None) -> str | None:
        folders = [
            name for name in self._folders() if label in (None, name.partition("-")[2])
        ]
        return next(filter(self._is_committed, reversed(folders)), None)

    def _manifest(self, label: str | None = None) -> tuple[StructType, dict[str, int]]:
        folder = self._latest(label)
        if folder is None:
            raise FileNotFoundError(f"{self.path} has no version {label or 'yet'}.")
        return self._read_manifest(folder)

    def _read_manifest(self, folder: str) -> tuple[StructType, dict[str, int]]:
        """Return a version's schema and its file sizes, keyed by path relative to the table."""
        uri = paths.resolve(self.path, folder, _MANIFEST_FILE)
        manifest = json.loads(paths.read_text(self.spark, uri))
        return StructType.fromJson(manifest["schema"]), manifest["files"]

    def _commit(self, df: DataFrame, label: str, kept: dict[str, int]) -> None:
        latest_version = max(
            (int(name.partition("-")[0]) for name in self._folders()), default=0
        )
        folder = f"{latest_version + 1:010d}-{label}"
        uri = paths.resolve(self.path, folder)
        with overridden_settings(df.sparkSession, TIMESTAMP_PUSHDOWN_SETTINGS):
            if NEXT_MERGE_COLUMN in df.columns:
                write_partitions_unsorted(df, uri, NEXT_MERGE_COLUMN)
            else:
                df.write.parquet(uri)
        self._own_versions.add(folder)
        new_files = {
            f"{folder}/{name}": size
            for name, size in paths.list_data_files(self.spark, uri)
        }
        manifest = {
            "schema": df.drop(NEXT_MERGE_COLUMN).schema.jsonValue(),
            "files": kept | new_files,
        }
        paths.write_text(
            self.spark, paths.resolve(uri, _MANIFEST_FILE), json.dumps(manifest)
        )
