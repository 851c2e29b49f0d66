"""Directory-based Parquet tables with atomic commits.

A table named ``assets`` is a set of Parquet files, so reading it is a plain scan. The layout is:

* ``assets.parquet``: the file or directory landed by external tools.
* ``assets.commits/added-<name>/``: one directory per append.
* ``assets.commits/<number>/``: one directory per commit that modifies rows.

Numbered commits are copy-on-write. Each manifest lists the active committed files and the landed or
appended files that have been superseded, so files that land later are always read. Every write goes
to a pending directory that is then renamed: an interrupted run leaves either the old or the new
version, and published files are never modified or deleted. Like a Structured Streaming checkpoint,
a lake requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable
from functools import cache, reduce
from typing import Any, NamedTuple, TypeVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, when, xxhash64
from pyspark.sql.types import StructType

from plantlake.folders import FileSystems
from plantlake.functions.text import or_empty
from plantlake.staging import create_staging_dir, write_with_metrics
from plantlake.tables import TableSpec

_MANIFEST = "_manifest.json"
_WRITE_ATTEMPTS = 5
# Rewrite files in batches of about this many removed rows, since their positions are broadcast.
_REMOVALS_AT_ONCE = 2_000_000
# Cap the micro-batch size so that a failure during a backlog loses at most one batch of work.
_STREAM_BATCH_BYTES = 256 * 1024**3
_parse_schema = cache(StructType.fromDDL)
T = TypeVar("T")


class ConcurrentWriteError(RuntimeError):
    """Another run modified the table after this run read it. Safe to retry."""


class _Manifest(NamedTuple):
    """Table state after a commit. File paths are relative to the lake root."""

    written: Collection[str] = ()
    absorbed: Collection[str] = ()
    load_no: int = 0
    highest_id: int = 0


class Lake:
    """Tables in a base directory plus optional ``overlays``. Writes go to the last layer."""

    def __init__(self, spark: SparkSession, base_dir: str, *overlays: str) -> None:
        self.spark = spark
        self.folders = FileSystems(spark)
        self.layers = [str(layer).rstrip("/") for layer in (base_dir, *overlays)]
        if not self.folders.is_folder(self.layers[0]):
            raise FileNotFoundError(f"There is no lake at {base_dir}.")

    def sandbox(self) -> Lake:
        """Return a lake that reads the same data but writes to scratch space, for dry runs."""
        return Lake(self.spark, *self.layers, create_staging_dir(self.spark))

    def location(self, name: str) -> str:
        """Return the path of ``name`` in the writable layer."""
        return f"{self.layers[-1]}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Open the latest version of a table."""
        return Table(self, spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's current rows. The result is empty if the table was never written."""
        return self.table(spec).read()


class Table:
    """A table pinned to one ``version``. Reopen it to see commits from other writers.

    Mutable tables have a ``load_no`` column with the number of the commit that last modified
    each row. It is null for landed rows.
    """

    def __init__(self, lake: Lake, spec: TableSpec) -> None:
        self.spec = spec
        self._lake = lake
        extra_columns = spec.job_columns, "load_no bigint" if spec.mutable else ""
        self._columns = ", ".join(filter(None, (spec.columns, *extra_columns)))
        self._commits = f"{spec.name}.commits"
        self._open()

    @property
    def load_no(self) -> int:
        """Commit number of the latest merge, or 0. Unlike ``version``, unaffected by compaction."""
        return self._manifest.load_no

    def read(self) -> DataFrame:
        """Read this version, including all landed and appended rows."""
        return self._union(self._scans())

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame of all rows landed in or written to the table."""
        reader = self._lake.spark.readStream.schema(self._columns).option(
            "maxFileAge", "36500d"
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", _STREAM_BATCH_BYTES)
        base_dir = self._lake.layers[0]
        name = f"{self.spec.name}.parquet"
        # The file source requires a directory or a glob, so match a single file with a glob.
        is_dir = self._lake.folders.is_folder(f"{base_dir}/{name}")
        sources = [f"{base_dir}/{name}" if is_dir else f"{base_dir}/{{{name}}}"]
        sources += [
            f"{layer}/{self._commits}/[0-9a]*/part-*" for layer in self._lake.layers
        ]
        return reduce(DataFrame.unionByName, map(reader.parquet, sources))

    def taken_ids(self) -> DataFrame:
        """Return IDs that include the table's ID high-water mark. Scans only new files."""
        max_id_df = self._lake.spark.range(0, 1, 1, 1).select(
            lit(self._manifest.highest_id)
        )
        return (
            self._union(self._loose_scans())
            .select(self.spec.id_column)
            .union(max_id_df)
        )

    def append(self, rows: DataFrame) -> int:
        """Append rows to an append-only table and return the row count."""
        if self.spec.mutable:
            raise ValueError(f"{self.spec.name} is changed by key; use merge.")
        pending_dir = self._pending()
        fs = self._lake.folders
        if row_count := write_with_metrics(self._conform(rows), pending_dir)["rows"]:
            fs.publish(
                pending_dir,
                self._lake.location(f"{self._commits}/added-{uuid.uuid4()}"),
            )
        else:
            fs.discard(pending_dir)
        return row_count

    def merge(self, changes: DataFrame, **metric_exprs: Column) -> dict[str, Any]:
        """Upsert ``changes``, replacing all rows per key, or deleting them if ``action`` is delete.

        Rows whose ``action`` is insert are added without matching. Only files containing updated or
        deleted keys are rewritten. Returns the change count as ``rows``, plus the given metrics.
        """
        if not self.spec.mutable:
            raise ValueError(f"{self.spec.name} only grows; use append.")
        action = "action" if "action" in changes.columns else "'update' AS action"
        versioned_df = self._conform(
            changes.withColumn("load_no", lit(self.version + 1)), action
        )
        leading_key = when(col("action") != "insert", col(self.spec.key[0]))
        pending_dir = self._pending()
        metrics = write_with_metrics(
            versioned_df,
            pending_dir,
            **metric_exprs,
            least_key=F.min(leading_key),
            greatest_key=F.max(leading_key),
            highest_id=self._highest_id(),
        )
        if not metrics["rows"]:
            self._lake.folders.discard(pending_dir)
            return metrics

        key_range = metrics["least_key"], metrics["greatest_key"]
        rewritten = (
            []
            if None in key_range
            else self._copy_unchanged_rows(pending_dir, key_range)
        )
        max_ids = [metrics["highest_id"], *(file.highest_id for file in rewritten)]
        self._commit(
            pending_dir,
            [file.path for file in rewritten],
            max(max_ids),
            self.version + 1,
        )
        return metrics

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table with ``rows`` and return the row count."""
        return self._rewrite(self._scans(), rows)

    def compact(self) -> int:
        """Rewrite the table sorted by key to improve data skipping for reads and merges."""
        scans, key_cols = self._scans(), self.spec.key
        sorted_df = (
            self._union(scans)
            .repartitionByRange(*key_cols)
            .sortWithinPartitions(*key_cols)
        )
        return self._rewrite(scans, sorted_df)

    def retrying(self, operation: Callable[[], T]) -> T:
        """Run a read-modify-write operation, reopening the table and retrying on write conflict."""
        for _ in range(_WRITE_ATTEMPTS - 1):
            try:
                return operation()
            except ConcurrentWriteError:
                self._open()
        return operation()

    def _open(self) -> None:
        """Find each layer's latest commit and load the current manifest.

        Versions are contiguous, so an exponential search avoids a directory listing.
        """
        fs, self.version, self._last_in_layer = self._lake.folders, 0, []
        for layer in self._lake.layers:
            step = 1
            while step:
                if fs.exists(f"{layer}/{self._commit_name(self.version + step)}"):
                    self.version, step = self.version + step, step * 2
                else:
                    step //= 2
            self._last_in_layer.append(self.version)
        self._manifest = _Manifest()
        if self.version:
            manifest_json = fs.read_text(
                f"{self._commit_folder(self.version)}/{_MANIFEST}"
            )
            self._manifest = _Manifest(**json.loads(manifest_json))

    def _commit_name(self, version: int) -> str:
        return f"{self._commits}/{version:09d}"

    def _commit_folder(self, version: int) -> str:
        layer = self._lake.layers[
            sum(latest < version for latest in self._last_in_layer)
        ]
        return f"{layer}/{self._commit_name(version)}"

    def _name_of(self, uri: str) -> str:
        pattern = rf".*/({re.escape(self.spec.name)}\.(?:parquet|commits)(?:/.*)?)"
        return re.fullmatch(pattern, unquote(uri))[1]

    def _scan(
        self, paths: Iterable[str], schema: str, base_dir: str | None = None
    ) -> DataFrame:
        escaped_paths = (re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths)
        reader = self._lake.spark.read.schema(schema)
        return (reader.option("basePath", base_dir) if base_dir else reader).parquet(
            *escaped_paths
        )

    def _loose_scans(self, subset: Collection[str] | None = None) -> list[DataFrame]:
        """Return scans of the landed and appended files that no commit has superseded."""
        scans = []
        superseded = set(self._manifest.absorbed)
        for layer in self._lake.layers:
            landing_path = f"{layer}/{self.spec.name}.parquet"
            sources = [(landing_path, self.spec.columns)]
            if not self.spec.mutable:
                sources.append((f"{layer}/{self._commits}/added-*", self._columns))
            for path, schema in sources:
                if not self._lake.folders.matches_any(path):
                    continue
                scan = self._lake.spark.read.schema(schema).parquet(path)
                if not superseded and subset is None:
                    scans.append(scan)
                    continue
                files = {self._name_of(uri): unquote(uri) for uri in scan.inputFiles()}
                if (
                    names := (files.keys() if subset is None else files.keys() & subset)
                    - superseded
                ):
                    base_dir = path if self._lake.folders.is_folder(path) else None
                    scans.append(
                        self._scan(map(files.get, sorted(names)), schema, base_dir)
                    )
        return scans

    def _scans(self, subset: Collection[str] | None = None) -> list[DataFrame]:
        """Return scans of all active files, or only those named in ``subset``."""
        files_by_base: dict[str | None, list[str]] = {}
        for name in self._manifest.written:
            if subset is None or name in subset:
                _, version, file = name.split("/", 2)
                commit_dir = self._commit_folder(int(version))
                base = f"{commit_dir}/kept" if "=" in file else None
                files_by_base.setdefault(base, []).append(f"{commit_dir}/{file}")
        schema = f"{self._columns}, action string"
        is_active = ~col("action").eqNullSafe("delete")
        commit_scans = [
            self._scan(files, schema, base).filter(is_active)
            for base, files in files_by_base.items()
        ]
        return self._loose_scans(subset) + commit_scans

    def _union(self, scans: list[DataFrame], *extra_exprs: str) -> DataFrame:
        if not scans:
            return self._conform(self._lake.spark.range(1).select().limit(0))
        dfs = [self._conform(scan, *extra_exprs) for scan in scans]
        for index, scan in enumerate(scans):
            # Spark puts partition columns last and reads empty-string partition values as null.
            if scan.columns[-1] in self.spec.partition_by:
                partition_cols = {
                    name: or_empty(name) for name in self.spec.partition_by
                }
                dfs[index] = dfs[index].withColumns(partition_cols)
        return reduce(DataFrame.union, dfs)

    def _conform(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        input_cols = set(rows.columns)
        cast_exprs = (
            f"cast({field.name if field.name in input_cols else 'null'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in _parse_schema(self._columns)
        )
        return rows.selectExpr(*cast_exprs, *extra_exprs)

    def _highest_id(self) -> Column:
        return coalesce(F.max(self.spec.id_column or lit(0)), lit(0))

    def _copy_unchanged_rows(self, pending_dir: str, key_range: tuple) -> list[Row]:
        """Copy the unchanged rows from files containing changed keys. Only keys are shuffled."""
        key_cols = list(self.spec.key)
        position_cols = "_metadata.file_path AS path", "_metadata.row_index AS _row"
        changes = self._scan([pending_dir], f"{self._columns}, action string")
        changed_keys = changes.filter(col("action") != "insert").select(*key_cols)

        def find_matches(scans: list[DataFrame]) -> DataFrame:
            pruned = self._union(scans, *position_cols).filter(
                col(key_cols[0]).between(*key_range)
            )
            return pruned.join(changed_keys, key_cols, "left_semi")

        if not (scans := self._scans()):
            return []
        aggs = count(lit(1)).alias("hits"), self._highest_id().alias("highest_id")
        files = find_matches(scans).groupBy("path").agg(*aggs).collect()
        batches = {}
        removals = 0
        for file in files:
            batches.setdefault(removals // _REMOVALS_AT_ONCE, set()).add(
                self._name_of(file.path)
            )
            removals += file.hits
        for scans in map(self._scans, batches.values()):
            removed_df = find_matches(scans).select(
                xxhash64("path").alias("_file"), "_row"
            )
            rows = self._union(scans, *position_cols).withColumn(
                "_file", xxhash64("path")
            )
            unchanged_df = rows.join(
                broadcast(removed_df), removed_df.columns, "left_anti"
            )
            self._conform(unchanged_df).write.parquet(
                f"{pending_dir}/kept", mode="append"
            )
        return files

    def _rewrite(self, scans: list[DataFrame], rows: DataFrame) -> int:
        pending_dir = self._pending()
        max_id = self._highest_id()
        metrics = write_with_metrics(
            self._conform(rows),
            f"{pending_dir}/kept",
            self.spec.partition_by,
            highest_id=max_id,
        )
        replaced_uris = [uri for scan in scans for uri in scan.inputFiles()]
        self._commit(pending_dir, replaced_uris, metrics["highest_id"], self.load_no)
        return metrics["rows"]

    def _pending(self) -> str:
        return self._lake.folders.make_temporary(
            self._lake.location(self._commits), "pending-"
        )

    def _commit(
        self, pending_dir: str, replaced_uris: list[str], max_id: int, load_no: int
    ) -> None:
        fs = self._lake.folders
        previous_manifest = self._manifest
        name = self._commit_name(self.version + 1)
        removed = set(map(self._name_of, replaced_uris))
        existing = set(previous_manifest.written)
        added = {
            f"{name}/{file}"
            for file in fs.files(pending_dir)
            if file.endswith(".parquet")
        }
        manifest = _Manifest(
            sorted(existing - removed | added),
            sorted(removed - existing | set(previous_manifest.absorbed)),
            load_no,
            max(max_id, previous_manifest.highest_id),
        )
        fs.write_text(f"{pending_dir}/{_MANIFEST}", json.dumps(manifest._asdict()))
        if not fs.publish(pending_dir, self._lake.location(name)):
            fs.discard(pending_dir)
            raise ConcurrentWriteError(f"{self.spec.name} changed during this run.")
        self._manifest = manifest
        self.version = self._last_in_layer[-1] = self.version + 1
