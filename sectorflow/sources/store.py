"""Crash-safe output tables on plain Parquet.

Every write goes to a new numbered version directory and is committed once Spark creates its ``_SUCCESS`` marker.
Partial writes are never read, no query overwrites its own input, and stored rows are never physically deleted. Each
table supports one writer at a time.
"""

import json
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from sectorflow.functions.expressions import named_exprs, in_list_sql
from sectorflow.sources.filesystem import Folder
from sectorflow.sources.scratch import materialize

# Tiered compaction factor: this many appended versions are merged into one directory, and likewise at each higher tier.
MERGE_EVERY = 32
# A table is compacted before reads would have to skip more than this many superseded rows and tombstones per live row.
MAX_SUPERSEDED_RATIO = 2
# A row's month as a YYYYMM integer, or 0 if the date is null.
MONTH_PARTITION_EXPR = "coalesce(year(trade_date) * 100 + month(trade_date), 0)"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so that joins with it are pruned from the plan."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


class VersionedTable:
    """A directory of table versions. If ``schema`` is omitted, the table must exist and its latest schema is used."""

    MARKED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema or self._stored_schema()
        )

    def _stored_schema(self) -> StructType:
        if not self.versions():
            raise FileNotFoundError(f"no finished table in {self.folder.path}")
        return self.spark.read.parquet(self.folder / self.versions()[-1]).schema

    @staticmethod
    def _started(names: Collection[str]) -> list[str]:
        return sorted(name for name in names if re.fullmatch(r"version=[0-9]{8}", name))

    def versions(self) -> list[str]:
        """List the committed versions, oldest first. ``_done-`` markers avoid a ``_SUCCESS`` lookup per version."""
        names = self.folder.names()
        done_ids = {name[-8:] for name in names if name.startswith("_done-")}
        return [
            name
            for name in self._started(names)
            if name[-8:] in done_ids or self.folder.has(f"{name}/_SUCCESS")
        ]

    def _save(self, rows: DataFrame, name: str, *partition_by: str) -> None:
        writer = rows.select(*self.schema.names).write.partitionBy(*partition_by)
        writer.options(**self.MARKED).parquet(self.folder / name)

    def next_write_no(self) -> int:
        return (
            max(
                (int(name[-8:]) for name in self._started(self.folder.names())),
                default=0,
            )
            + 1
        )

    def _write(self, rows: DataFrame, *partition_by: str) -> str:
        version = f"version={self.next_write_no():08d}"
        self._save(rows, version, *partition_by)
        self.folder.create(f"_done-{version[-8:]}", b"")
        return version

    def _read(self, names: Sequence[str], **options: str) -> DataFrame:
        if not names:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(**options)
        return reader.parquet(*(self.folder / name for name in names)).select(
            *self.schema.names
        )


class SnapshotTable(VersionedTable):
    """A table in which each version is a full snapshot and only the latest is read."""

    def read(self) -> DataFrame:
        return self._read(self.versions()[-1:])

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write the rows as a new snapshot and return them read back from storage."""
        return self._read([self._write(rows)])


class AppendTable(VersionedTable):
    """An append-only table whose contents are the union of all its versions.

    Version ranges are compacted into ``_merged``, so that years of daily writes are read from a few dozen directories.
    """

    def read(self, skip: int = 0) -> DataFrame:
        """Read the table, excluding its first ``skip`` versions."""
        versions, paths = self.versions(), []
        merged_names = (
            self.folder.names("_merged") if len(versions) >= MERGE_EVERY else []
        )
        merged_ranges = sorted(
            (tuple(map(int, name.split("-"))), f"_merged/{name}")
            for name in merged_names
        )
        while skip < len(versions):
            candidates = (
                (end, name)
                for (start, end), name in reversed(merged_ranges)
                if start == skip
            )
            committed = (
                (end, name)
                for end, name in candidates
                if self.folder.has(f"{name}/_SUCCESS")
            )
            skip, path = next(committed, (skip + 1, versions[skip]))
            paths.append(path)
        return self._read(paths, recursiveFileLookup="true")

    def append(self, rows: DataFrame) -> DataFrame:
        """Append the rows and return them read back from storage."""
        appended_df = self._read([self._write(rows)])
        end, merge_size = len(self.versions()), 1
        while end % (merge_size * MERGE_EVERY) == 0:
            merge_size *= MERGE_EVERY
        if merge_size > 1:
            self._save(
                self.read(skip=end - merge_size).hint("rebalance"),
                f"_merged/{end - merge_size}-{end}",
            )
        return appended_df

    def append_any(self, rows: DataFrame) -> DataFrame:
        """Like ``append``, but skip the write if ``rows`` is empty and the table already exists."""
        if self.versions() and (rows := materialize(rows)).isEmpty():
            return rows
        return self.append(rows)

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append only the rows whose key is not in the table yet, which makes the write idempotent."""
        return self.append_any(
            rows.join(self.read().select(*keys).distinct(), list(keys), "left_anti")
        )

    def append_sessions(self, rows: DataFrame, sessions: Collection[date]) -> None:
        """Append the rows for those ``sessions`` that are not in the table yet."""
        missing_sessions = self.lacking(sessions)
        if missing_sessions:
            self.append(rows.filter(in_list_sql("trade_date", missing_sessions)))

    def lacking(self, sessions: Collection[date]) -> list[date]:
        """Return the ``sessions`` that match no stored ``trade_date``."""
        stored_dates_df = (
            self.read()
            .filter(in_list_sql("trade_date", sessions))
            .select("trade_date")
            .distinct()
        )
        return sorted(
            set(sessions) - {row.trade_date for row in stored_dates_df.collect()}
        )


class KeyedTable:
    """A merge-on-read table in which an upsert replaces all rows of a key. Each write holds only the changed keys.

    A write appends the new rows plus one tombstone per key, which supersedes the rows of earlier writes. Keys may be
    null. A write that would leave too many superseded rows instead compacts all live rows into a new *base*
    subdirectory, which also receives later writes. Only the latest base is ever read.
    """

    _OWN = "write_no int, is_mark boolean, hides bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.keys = list(keys)
        metadata_schema, schema = (
            StructType.fromDDL(self._OWN),
            AppendTable(spark, self._newest_base(), schema).schema,
        )
        self._columns = [
            name for name in schema.names if name not in metadata_schema.names
        ]
        self._schema = StructType(
            [*(schema[name] for name in self._columns), *metadata_schema]
        )

    def _bases(self) -> list[str]:
        return [
            name for name in self.folder.names() if re.fullmatch(r"base=[0-9]{8}", name)
        ]

    def _newest_base(self) -> str:
        committed = (
            name
            for name in reversed(self._bases())
            if self.folder.has(f"{name}/version={1:08d}/_SUCCESS")
        )
        return self.folder / next(committed, "")

    def _changes(self) -> AppendTable:
        return AppendTable(self.spark, self._newest_base(), self._schema)

    def exists(self) -> bool:
        return bool(self._changes().versions())

    def _join(
        self, rows: DataFrame, keys: DataFrame, how: str, condition: str = "true"
    ) -> DataFrame:
        other_df = keys.toDF(*(f"other_{name}" for name in keys.columns))
        key_condition = " AND ".join(f"{key} <=> other_{key}" for key in self.keys)
        return rows.join(other_df, expr(f"{key_condition} AND {condition}"), how)

    def read(self) -> DataFrame:
        changelog = self._changes()
        rows = changelog.read()
        if len(changelog.versions()) > 1:
            tombstones_df = (
                rows.filter("is_mark")
                .groupBy(*self.keys)
                .agg(*named_exprs(write_no="max(write_no)"))
            )
            rows = self._join(
                rows.filter("NOT is_mark"),
                tombstones_df,
                "left_anti",
                "write_no < other_write_no",
            )
        return rows.select(*self._columns)

    def _tally(self, adds: int, hides: int) -> list[Column]:
        digest_expr = f"{adds - hides} * CAST(xxhash64(to_json(struct({', '.join(self._columns)}))) AS DECIMAL(20))"
        return [
            *map(col, self.keys),
            *named_exprs(digest=digest_expr, adds=f"{adds}L", hides=f"{hides}L"),
        ]

    def _marks(self, rows: DataFrame, replacing: DataFrame) -> DataFrame:
        """Build a tombstone for each changed key, with counts of inserted (``adds``) and superseded (``hides``) rows."""
        affected_keys_df = rows.select(*self.keys).union(replacing.select(*self.keys))
        existing_df = self._join(self.read(), affected_keys_df.distinct(), "left_semi")
        grouped = (
            rows.select(*self._tally(1, 0))
            .union(existing_df.select(*self._tally(0, 1)))
            .groupBy(*self.keys)
        )
        return grouped.agg(
            *named_exprs(
                is_mark="sum(digest) != 0", adds="sum(adds)", hides="sum(hides)"
            )
        ).filter("is_mark")

    def upsert(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Replace the stored rows whose key is in ``rows`` or ``replacing`` with ``rows``, and return the table."""
        changelog = self._changes()
        rows = rows.select(*self._columns)
        default_metadata = named_exprs(is_mark="false", hides="0L")
        if not (write_no := len(changelog.versions())):
            return changelog.append(
                rows.select("*", *default_metadata, *named_exprs(write_no="0"))
            ).select(*self._columns)
        rows = materialize(rows)
        tombstones_df = materialize(
            self._marks(rows, rows if replacing is None else replacing)
        )
        current_stats_df = changelog.read().selectExpr(
            "false AS is_new", "is_mark", "bigint(NOT is_mark) AS adds", "hides"
        )
        projected_stats_df = current_stats_df.union(
            tombstones_df.selectExpr("true", "is_mark", "adds", "hides")
        )
        compaction_condition = f"count_if(is_mark) + sum(hides) > {MAX_SUPERSEDED_RATIO} * (sum(adds) - sum(hides))"
        has_changes, needs_compaction = projected_stats_df.selectExpr(
            "bool_or(is_new)", compaction_condition
        ).first()
        changed_df = self._join(rows, tombstones_df, "left_semi")
        if has_changes and needs_compaction:
            live_df = self._join(self.read(), tombstones_df, "left_anti").union(
                changed_df
            )
            base_path = (
                self.folder
                / f"base={max((int(name[-8:]) for name in self._bases()), default=0) + 1:08d}"
            )
            AppendTable(self.spark, base_path, self._schema).append(
                live_df.select("*", *default_metadata, *named_exprs(write_no="0"))
            )
        elif has_changes:
            delta_df = changed_df.select("*", *default_metadata).unionByName(
                tombstones_df, allowMissingColumns=True
            )
            changelog.append(delta_df.withColumn("write_no", lit(write_no)))
        return self.read()


class SessionTable(VersionedTable):
    """A table partitioned by ``trade_date``, in which the latest write of each partition is current.

    Each write ends by saving a manifest of the current partitions, so a read needs only the latest manifest.
    """

    def _folders(self) -> dict[str, str]:
        manifests = [
            name for name in self.folder.names() if name.startswith("_sessions-")
        ]
        if manifests:
            return json.loads(self.folder.read(manifests[-1]))
        return {
            name: version
            for version in self.versions()
            for name in self._dates_in(version)
        }

    def _dates_in(self, version: str) -> list[str]:
        return [
            name
            for name in self.folder.names(version)
            if name.startswith("trade_date=")
        ]

    def read(self) -> DataFrame:
        return self._read(
            [f"{version}/{name}" for name, version in self._folders().items()],
            basePath=self.folder.path,
        )

    def replace_sessions(
        self, rows: DataFrame, sessions: Collection[date] = ()
    ) -> DataFrame:
        """Overwrite the partitions for ``sessions`` and the dates in ``rows``, keep the rest and return the table."""
        replaced_partitions = {f"trade_date={session}" for session in sessions}
        manifest = {
            name: version
            for name, version in self._folders().items()
            if name not in replaced_partitions
        }
        # Rebalancing writes a small session as one file and splits a large one across tasks.
        version = self._write(rows.hint("rebalance", "trade_date"), "trade_date")
        manifest |= dict.fromkeys(self._dates_in(version), version)
        self.folder.write(f"_sessions-{version[-8:]}", json.dumps(manifest).encode())
        return self.read()


@dataclass(frozen=True)
class WriteResult:
    """A committed write: its version number, its rows read back from storage, and the row count."""

    number: int
    rows: DataFrame
    count: int


class MonthlyTable(VersionedTable):
    """A table in which each version is partitioned by month and sorted by ``trade_date``.

    Every row records its version number in ``stored_in``. Which rows are current is tracked by a separate catalog,
    which the caller writes after the data.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, stored_in int, month int")

    def add(self, rows: DataFrame, *order: str) -> WriteResult:
        """Write the rows as a new version, sorted by the ``order`` columns within each date."""
        write_no = self.next_write_no()
        observation = Observation()
        rebalanced_df = rows.select(
            "*", *named_exprs(stored_in=str(write_no), month=MONTH_PARTITION_EXPR)
        ).hint("rebalance", "month")
        sorted_df = rebalanced_df.sortWithinPartitions("month", "trade_date", *order)
        version = self._write(
            sorted_df.observe(observation, *named_exprs(rows="count(1)")), "month"
        )
        return WriteResult(
            write_no, self._read([version]).drop("month"), observation.get["rows"]
        )

    def read(self, partitions_df: DataFrame) -> DataFrame:
        """Read the partitions given by ``stored_in`` and ``month``, without listing any other directory."""
        partitions = sorted(
            partitions_df.select("stored_in", "month").distinct().collect()
        )
        return self._read(
            [f"version={write_no:08d}/month={month}" for write_no, month in partitions]
        ).drop("month")


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as a new snapshot of the table at ``path`` and return them read back from storage."""
    return SnapshotTable(rows.sparkSession, path, rows.schema).replace(rows)
