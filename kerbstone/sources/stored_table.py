"""Parquet tables with atomic updates, stored as a sequence of immutable commit folders.

Each commit is a numbered folder that becomes visible only once Spark writes its ``_SUCCESS``
marker. A failed write therefore leaves the table unchanged, and readers never see a partial commit.
The folder name includes a tag, which lets a restarted job determine where to resume.

Concurrent writers are not supported. This module never deletes data; ``superseded_folders`` lists
the folders that a retention job can safely remove.
"""

import json
import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.errors import MissingInputError
from kerbstone.sources.buckets import Buckets
from kerbstone.toolkit import files
from kerbstone.toolkit.workspace import compact_writer, intermediates, materialised

_SNAPSHOT = "snapshot"
_DELTA = "delta"
_BUNDLE = "bundle"
_UPDATE_FOLDER_GLOB = "[0-9]*-*-*"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_MAX_DELTAS = 100
_MAX_DELTA_RATIO = 0.1


@dataclass(frozen=True)
class _Commit:
    """A commit folder ``<number>-<kind>.<attempt>-<tag>``. Bucketed kinds end in ``_<buckets>``."""

    number: int
    kind: str
    buckets: int | None
    tag: str
    path: str

    @classmethod
    def at(cls, path: str) -> "_Commit":
        number, kind_spec, tag = path.rpartition("/")[2].split("-", 2)
        kind, _, buckets = kind_spec.partition(".")[0].partition("_")
        return cls(int(number), kind, int(buckets) if buckets else None, tag, path)


class _CommittedFolders(ABC):
    """Tracks the completed commits under a path, as of when it was opened or last written."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._schema: StructType | None = None
        markers = files.matching(spark, path, f"{_UPDATE_FOLDER_GLOB}/_SUCCESS")
        self._commits = [_Commit.at(marker.rpartition("/")[0]) for marker in markers]

    @property
    def version(self) -> int:
        """The latest commit number, or 0 if there are no commits."""
        return self._commits[-1].number if self._commits else 0

    @property
    def tag(self) -> str | None:
        """The tag of the latest commit."""
        return self._commits[-1].tag if self._commits else None

    def superseded_folders(self) -> list[str]:
        """List the folders that the current version does not read, including failed attempts."""
        live_paths = {
            files.qualify_path(self.spark, commit.path) for commit in self._live()
        }
        unused = (
            set(files.matching(self.spark, self.path, _UPDATE_FOLDER_GLOB)) - live_paths
        )
        return [
            path for path in sorted(unused) if _Commit.at(path).number <= self.version
        ]

    @abstractmethod
    def _live(self) -> list[_Commit]:
        """Return the commits that make up the current table version."""

    def _commit(
        self, df: DataFrame, kind: str, tag: str, buckets: Buckets | None = None
    ) -> None:
        kind_spec = f"{kind}_{buckets.count}" if buckets else kind
        folder_name = (
            f"{self.version + 1:010d}-{kind_spec}.{uuid.uuid4().hex[:12]}-{tag}"
        )
        path = files.join_path(self.path, folder_name)
        writer = compact_writer(df).option(_SUCCESS_MARKER_SETTING, True)
        if buckets:
            # An empty bucketed write produces no files to infer the schema from.
            files.write_text(
                self.spark, self._schema_file(self.version + 1), df.schema.json()
            )
            buckets.write(df.sparkSession, writer, path)
        else:
            writer.parquet(path)
        self._commits.append(_Commit.at(path))
        self._schema = df.schema

    def _schema_file(self, version: int) -> str:
        return files.join_path(self.path, "schemas", f"{version:010d}.json")

    def _scan(self, *commits: _Commit) -> DataFrame:
        if not commits:
            raise MissingInputError(f"Nothing has been stored in {self.path}")
        if self._schema is None and commits[0].buckets:
            schema_json = files.read_text(
                self.spark, self._schema_file(commits[0].number)
            )
            self._schema = StructType.fromJson(json.loads(schema_json))
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*[files.escape_glob(commit.path) for commit in commits])
        self._schema = df.schema
        return df


class AppendTable(_CommittedFolders):
    """An append-only table. Every 100 appends are compacted into fewer, larger files."""

    def append(self, df: DataFrame, tag: str) -> None:
        """Append rows. A retry with the same tag as the latest commit is a no-op."""
        if tag == self.tag:
            return
        self._commit(df, _DELTA, tag)
        if len(deltas := [c for c in self._live() if c.kind == _DELTA]) >= _MAX_DELTAS:
            self._commit(self._scan(*deltas), _BUNDLE, tag)

    def read(self) -> DataFrame:
        return self._scan(*self._live())

    def _live(self) -> list[_Commit]:
        compactions = [commit for commit in self._commits if commit.kind == _BUNDLE]
        last_compacted = compactions[-1].number if compactions else 0
        return compactions + [
            commit for commit in self._commits if commit.number > last_compacted
        ]


class UpsertTable(_CommittedFolders):
    """A table in which upserted rows replace all existing rows with the same non-null key.

    Data is stored as a snapshot plus deltas from later small upserts. The snapshot is bucketed by
    key so that only the changes are shuffled. If an upsert would push the deltas past 10% of the
    table or past the delta count limit, it is compacted with them into a new snapshot.

    Pass ``unique=False`` if one key can have very many rows. Rows for which ``removed`` is true
    are tombstones: they delete a key by replacing its earlier rows, and are excluded from reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        unique: bool = True,
        removed: Column | None = None,
    ):
        super().__init__(spark, path)
        self.key, self._unique = key, unique
        self._is_present = F.lit(True) if removed is None else ~removed

    def replace(self, df: DataFrame, tag: str = "load", bucketed: bool = True) -> None:
        """Overwrite the table with a new snapshot.

        Pass ``bucketed=False`` if another full overwrite is likely. The data then keeps its current
        partitioning, and is only shuffled into buckets by a later upsert.
        """
        if not bucketed:
            return self._commit(df.filter(self._is_present), _SNAPSHOT, tag)
        buckets = Buckets.fitting(df, self.key)
        with intermediates(self.spark):
            self._commit(self._for_writing(df, buckets), _SNAPSHOT, tag, buckets)

    def upsert(self, df: DataFrame, tag: str = "upsert") -> None:
        if not self.version:
            return self.replace(df, tag)
        with intermediates(self.spark):
            df = materialised(df, compact=True)
            if not self._lacks_buckets() and self._fits_a_delta(df):
                self._commit(df, _DELTA, tag)
            else:
                self._fold(df, tag)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        snapshot, buckets, deltas = self._open(version)
        return self._overlaid(snapshot, buckets, deltas)

    def matching(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the stored rows whose key occurs in ``df``, using bucket pruning."""
        snapshot, buckets, deltas = self._open(version)
        keys = df.select(self.key)
        stored_df = self._overlaid(buckets.holding(snapshot, keys), buckets, deltas)
        join_keys = (
            keys.distinct()
            if buckets.outgrown_by(df)
            else buckets.aligned(keys.distinct())
        )
        return stored_df.join(join_keys, self.key, "semi").select(stored_df.columns)

    def was_rewritten_since(self, version: int) -> bool:
        """Return whether a new snapshot has been written after ``version``."""
        return self._live()[0].number > version

    def upserted_since(self, version: int) -> DataFrame:
        """Return all rows from the deltas after ``version``, including superseded rows."""
        later_commits = [commit for commit in self._commits if commit.number > version]
        return self._scan(
            *[commit for commit in later_commits if commit.kind == _DELTA]
        )

    def _live(self, version: int | None = None) -> list[_Commit]:
        """Return the latest snapshot and its subsequent deltas, as of ``version``."""
        live_commits: list[_Commit] = []
        for commit in self._commits:
            if version is None or commit.number <= version:
                live_commits = (
                    [commit] if commit.kind == _SNAPSHOT else [*live_commits, commit]
                )
        return live_commits

    def _open(
        self, version: int | None = None
    ) -> tuple[DataFrame, Buckets, list[_Commit]]:
        live_commits = self._live(version)
        snapshot = self._scan(*live_commits[:1])
        buckets = Buckets(self.key, live_commits[0].buckets or 1)
        if buckets.count > 1:
            snapshot = buckets.read(self.spark, live_commits[0].path, snapshot.schema)
        return snapshot, buckets, live_commits[1:]

    def _fits_a_delta(self, df: DataFrame) -> bool:
        """Return whether adding ``df`` keeps the deltas within their count and size limits."""
        snapshot, *deltas = self._live()
        if len(deltas) >= _MAX_DELTAS:
            return False
        base_size, *delta_sizes = [
            files.size_in_bytes(self.spark, c.path) for c in self._live()
        ]
        if (
            sum(delta_sizes) + files.estimate_input_bytes(df)
            <= base_size * _MAX_DELTA_RATIO
        ):
            return True
        # Fall back to row counts: small deltas compress far worse than a sorted snapshot.
        changed_count = df.count() + (self._scan(*deltas).count() if deltas else 0)
        return changed_count <= self._scan(snapshot).count() * _MAX_DELTA_RATIO

    def _lacks_buckets(self) -> bool:
        """Return whether the snapshot is unbucketed but large enough to need bucketing."""
        snapshot = self._live()[0]
        return not snapshot.buckets and Buckets(self.key, 1).outgrown_by(
            self._scan(snapshot)
        )

    def _overlaid(
        self, snapshot: DataFrame, buckets: Buckets, deltas: list[_Commit]
    ) -> DataFrame:
        if not deltas:
            return snapshot
        changes = self._newest(deltas)
        unchanged = snapshot.join(self._keys(changes, buckets), self.key, "anti")
        return unchanged.select(snapshot.columns).unionByName(
            changes.filter(self._is_present)
        )

    def _fold(self, df: DataFrame, tag: str) -> None:
        """Compact the snapshot, its deltas and ``df`` into a new snapshot, bucket by bucket."""
        snapshot, buckets, deltas = self._open()
        if deltas:
            df = df.unionByName(self._newest(deltas).join(df, self.key, "anti"))
        if buckets.outgrown_by(snapshot.unionByName(df)):
            unchanged = snapshot.join(df.select(self.key).distinct(), self.key, "anti")
            return self.replace(unchanged.select(snapshot.columns).unionByName(df), tag)
        # Force a sort-merge join: a broadcast could mix buckets in a task and multiply their files.
        unchanged = snapshot.join(
            self._keys(df, buckets).hint("merge"), self.key, "anti"
        )
        merged = unchanged.select(snapshot.columns).unionByName(
            self._for_writing(df, buckets)
        )
        self._commit(merged, _SNAPSHOT, tag, buckets)

    def _newest(self, deltas: list[_Commit]) -> DataFrame:
        """Return each key's rows from the latest delta that contains that key."""
        changes = self._scan(*deltas)
        if len(deltas) == 1:
            return changes
        relative_path = F.substring_index("_metadata.file_path", "/", -2)
        commit_number = F.substring_index(relative_path, "-", 1).cast("long")
        changes = changes.withColumn("_commit", commit_number)
        latest_commits = changes.groupBy(self.key).agg(
            F.max("_commit").alias("_commit")
        )
        return changes.join(latest_commits, [self.key, "_commit"], "semi").drop(
            "_commit"
        )

    def _keys(self, df: DataFrame, buckets: Buckets) -> DataFrame:
        keys = df.select(self.key)
        return buckets.aligned(keys if self._unique else keys.distinct())

    def _for_writing(self, df: DataFrame, buckets: Buckets) -> DataFrame:
        active_df = df.filter(self._is_present)
        return buckets.aligned(active_df) if self._unique else buckets.spread(active_df)
