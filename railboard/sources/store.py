"""A directory of Parquet tables that are updated by atomic load transactions.

A load never modifies existing files. It appends to the current version of a partition or creates a
new version, then commits by writing a small manifest that lists the current versions::

    <root>/<table>/<partition folders>/version=<id>/write=<attempt>-<id>/*.parquet
    <root>/loads/<load number>/_manifest.json
    <root>/loads/<load number>/entry.json        (writer metadata for the ledger)

Readers use the latest manifest and filter out writes from uncommitted attempts, so a partial load
is never visible and is safe to retry. If two loads start from the same manifest, the second to
commit fails with ``ConcurrentLoadError``. This requires a file system with atomic renames; on an
object store, keep all writers in one application, where a lock serializes their loads.
"""

import copy
import json
import logging
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railboard.operators.keyed import filter_new_rows, upsert_by_key
from railboard.sources.files import Folder
from railboard.tables import Table, to_ddl

logger = logging.getLogger(__name__)

# Above this many shuffle partitions, rebalance first, or every task would write to every folder.
MAX_FILES_PER_PARTITION = 200

_MANIFEST = "_manifest.json"
_ENTRY = "entry.json"
_OWNER = "_owner"
_FOLDER_COLUMNS = {"version": "string", "write": "string"}
_LEDGER_SCHEMA = "load_number int, writer string, batch_id bigint, status string, finished_at timestamp"


class ConcurrentLoadError(RuntimeError):
    """Another load committed first. This load had no effect and can be retried."""


@dataclass
class Manifest:
    """The state of a store after a load. Appends to existing partitions do not grow it.

    Attributes:
        attempt: The attempt that wrote this manifest. Each load attempt gets a new number.
        abandoned: Earlier attempts that did not commit.
        folders: The current version folder of each partition, by table.
        clock_micros: The board clock, i.e. the latest fetch time of any position poll.
        newest_poll: Fetch time and ID of the latest usable position response.
        last_batches: The last committed micro-batch ID, by stream.
        last_offsets: The highest stored offset, by topic partition.
    """

    load_number: int = 0
    attempt: int = 0
    abandoned: list[int] = field(default_factory=list)
    folders: dict[str, list[str]] = field(default_factory=dict)
    clock_micros: int | None = None
    newest_poll: list[int | str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)
    last_offsets: dict[str, int] = field(default_factory=dict)


class Snapshot:
    """A view of the tables as of one manifest. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: Folder, manifest: Manifest) -> None:
        self.spark = spark
        self.manifest = manifest
        self._root = root

    def folders(self, table: Table) -> list[str]:
        """Return the table's data folders, relative to the store root."""
        return self.manifest.folders.get(table.name, [])

    def partitions(self, table: Table) -> list[str]:
        """Return the table's partition paths, e.g. ``fetch_date=2025-11-01``."""
        return [_extract_partition_path(folder) for folder in self.folders(table)]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        folders = self.folders(table)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _extract_partition_path(folder) in partitions
            ]
        return self._read_folders(table, folders)

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        columns = table.stored_columns
        if not folders:
            nulls = ", ".join(
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            )
            return self.spark.sql(f"SELECT {nulls} LIMIT 0")
        attempt = F.substring_index("write", "-", 1).cast("int")
        return (
            self.spark.read.schema(to_ddl(columns | _FOLDER_COLUMNS))
            .option("basePath", self._root / table.name)
            .parquet(*[self._root / folder for folder in folders])
            .filter(
                (attempt <= self.manifest.attempt)
                & ~attempt.isin(self.manifest.abandoned)
            )
            .drop(*_FOLDER_COLUMNS)
        )


class LoadTransaction(Snapshot):
    """An open transaction. It reads its own writes; different tables may be written in parallel."""

    def __init__(
        self, spark: SparkSession, root: Folder, base: Manifest, attempt: int
    ) -> None:
        super().__init__(spark, root, copy.deepcopy(base))
        self.manifest.load_number += 1
        self.manifest.abandoned += range(base.attempt + 1, attempt)
        self.manifest.attempt = attempt
        self.started_micros = time.time_ns() // 1000
        self._touched: defaultdict[str, set[str]] = defaultdict(set)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows and return them as stored."""
        return self._read_folders(table, list(self._write(table, rows).values()))

    def replace(
        self, table: Table, rows: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Overwrite the table, or only the given partitions, and return the rows as stored."""
        self.drop(table, self.partitions(table) if partitions is None else partitions)
        return self.append(table, rows)

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert rows by the table's key. Only partitions that receive rows are rewritten."""
        if not table.partition_by:
            self.replace(
                table,
                upsert_by_key(self.read(table), self._conform(table, rows), table.key),
            )
            return
        existing_folders = self.folders(table)
        written = self._write(table, rows, new_versions=True)
        if superseded := [
            folder
            for folder in existing_folders
            if _extract_partition_path(folder) in written
        ]:
            incoming = self._read_folders(table, list(written.values()))
            unchanged = filter_new_rows(
                self._read_folders(table, superseded), incoming, table.key
            )
            self._write(table, unchanged)

    def drop(self, table: Table, partitions: Collection[str]) -> None:
        """Drop partitions from a table. Their files remain for readers of earlier snapshots."""
        self.manifest.folders[table.name] = [
            folder
            for folder in self.folders(table)
            if _extract_partition_path(folder) not in partitions
        ]

    def touched_partitions(self, table: Table) -> set[str]:
        """Return the partitions of a table that this load has written to."""
        return set(self._touched[table.name])

    def advance_clock(self, fetched_micros: int | None) -> None:
        """Advance the board clock to the given fetch time. The clock never moves backwards."""
        clock = self.manifest.clock_micros
        if fetched_micros is not None and (clock is None or fetched_micros > clock):
            self.manifest.clock_micros = fetched_micros

    def _conform(self, table: Table, rows: DataFrame) -> DataFrame:
        """Cast rows to the table schema, filling in missing lineage values."""
        now = f"timestamp_micros({self.started_micros})"
        defaults = {
            "load_number": self.manifest.load_number,
            "loaded_at": now,
            "refreshed_at": now,
        }
        exprs = {name: name for name in table.columns}
        for name in table.lineage:
            default = defaults.get(name, "NULL")
            exprs[name] = (
                f"coalesce({name}, {default})" if name in rows.columns else default
            )
        types = table.stored_columns
        casts = [
            f"CAST({expr} AS {types[name]}) AS {name}" for name, expr in exprs.items()
        ]
        return rows.selectExpr(*casts)

    def _write(
        self, table: Table, rows: DataFrame, new_versions: bool = False
    ) -> dict[str, str]:
        """Stage rows, move them into the table, and return the written folder per partition."""
        write_id = f"{self.manifest.attempt:010d}-{uuid.uuid4().hex[:12]}"
        staging_dir = f"_draft-{write_id}"
        rows = self._conform(table, rows)
        partition_cols = {
            partition.name: partition.value() for partition in table.partition_by
        }
        if partition_cols:
            rows = rows.withColumns(partition_cols)
            if _get_shuffle_partitions(self.spark) > MAX_FILES_PER_PARTITION:
                rows = rows.hint("rebalance", *partition_cols)
        rows.write.options(**_parquet_write_options(table)).partitionBy(
            *partition_cols
        ).parquet(self._root / staging_dir)

        versions = {
            _extract_partition_path(folder): folder for folder in self.folders(table)
        }
        written = {}
        for folder in self._root.subfolders(staging_dir, len(partition_cols)):
            partition = folder.partition("/")[2]
            if new_versions or partition not in versions:
                versions[partition] = (
                    f"{table.name}{folder.removeprefix(staging_dir)}/version={write_id}"
                )
                self._root.make(versions[partition])
            written[partition] = f"{versions[partition]}/write={write_id}"
            self._root.rename(folder, written[partition])
        self._root.remove(staging_dir)
        self.manifest.folders[table.name] = sorted(versions.values())
        self._touched[table.name].update(written)
        return written


class Store:
    """The tables of one deployment, under ``root``. Superseded versions are not deleted."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self._turn = threading.Lock()
        self._manifest = Manifest()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables as of the latest committed load."""
        manifest = self._manifest
        latest_load_number = self._newest_load_number(manifest.load_number)
        if latest_load_number != manifest.load_number:
            manifest_json = self.root.read_text(
                f"{_load_folder(latest_load_number)}/{_MANIFEST}"
            )
            manifest = self._manifest = Manifest(**json.loads(manifest_json))
        return Snapshot(self.spark, self.root, manifest)

    def read(self, table: Table) -> DataFrame:
        """Read a table's latest version. Use ``snapshot`` for consistent reads across tables."""
        return self.snapshot().read(table)

    def ledger(self) -> DataFrame:
        """Return the log of finished loads, with the writer, micro-batch ID and status of each."""
        self.root.make("loads")
        reader = self.spark.read.schema(_LEDGER_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.json(self.root / "loads")

    @contextmanager
    def load(
        self, writer: str, batch_id: int | None = None
    ) -> Iterator[LoadTransaction]:
        """Open a transaction that commits atomically on exit, or aborts if the block raises."""
        with self._turn:
            base = self.snapshot().manifest
            attempt = base.attempt + 1
            while not self._claim(f"attempts/{attempt:010d}", {}):
                attempt += 1
            load = LoadTransaction(self.spark, self.root, base, attempt)
            entry = {"writer": writer, "batch_id": batch_id}
            try:
                yield load
                if batch_id is not None:
                    load.manifest.last_batches[writer] = batch_id
                self._commit(load.manifest, entry)
            except Exception:
                failure_entry = _serialize_log_entry(load.manifest, entry, "failed")
                self.root.write_new_text(
                    f"loads/failed-{attempt:010d}.json", failure_entry
                )
                raise

    def _newest_load_number(self, last_known: int) -> int:
        """Find the latest load by exponential search. Contiguous numbering avoids a listing."""
        step = 1
        while step:
            if self.root.exists(f"{_load_folder(last_known + step)}/{_ENTRY}"):
                last_known, step = last_known + step, step * 2
            else:
                step //= 2
        return last_known

    def _commit(self, manifest: Manifest, entry: dict) -> None:
        files = {
            _MANIFEST: json.dumps(asdict(manifest)),
            _ENTRY: _serialize_log_entry(manifest, entry, "committed"),
        }
        if not self._claim(_load_folder(manifest.load_number), files):
            raise ConcurrentLoadError(
                f"another writer finished load {manifest.load_number} first"
            )
        self._manifest = manifest
        logger.info(
            "Finished load %d of %s: %s", manifest.load_number, self.root.path, entry
        )

    def _claim(self, folder: str, files: dict[str, str]) -> bool:
        """Create ``folder`` with ``files`` by atomic rename. Return False if it already existed."""
        staging_dir = f"{folder.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        for name, text in {**files, _OWNER: staging_dir}.items():
            self.root.write_new_text(f"{staging_dir}/{name}", text)
        self.root.rename(staging_dir, folder)
        return self.root.read_text(f"{folder}/{_OWNER}") == staging_dir


def _load_folder(load_number: int) -> str:
    return f"loads/{load_number:010d}"


def _serialize_log_entry(manifest: Manifest, entry: dict, status: str) -> str:
    outcome = {"status": status, "finished_at": datetime.now(UTC).isoformat()}
    return json.dumps({"load_number": manifest.load_number, **entry, **outcome})


def _extract_partition_path(folder: str) -> str:
    return "/".join(folder.split("/")[1:-1])


def _parquet_write_options(table: Table) -> dict[str, str]:
    """Return Parquet options, with a Bloom filter sized per file on the lookup column, if any.

    Zstandard halves the size of hexadecimal hashes, which Snappy cannot compress.
    """
    options = {"compression": "zstd"}
    if not table.lookup_by:
        return options
    return options | {
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.enabled#{table.lookup_by}": "true",
        f"parquet.bloom.filter.candidates.number#{table.lookup_by}": "12",
    }


def _get_shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
