"""Parquet tables whose writes can be retried after a crash without duplicating or losing rows.

Spark's save modes cannot guarantee this: a retried append writes its rows twice, and an overwrite
deletes before it commits. Instead, each change is written to a hidden staging directory and
committed by a rename. Like Spark's streaming checkpoints, this requires a file system with atomic
renames. Existing files are never overwritten or deleted.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rotorline.sources.folders import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Step(NamedTuple):
    """The idempotency key of a write, which lets a table detect retries.

    Each writer numbers its steps in ascending order, like streaming batch IDs.
    """

    writer: str
    number: int

    @classmethod
    def one_off(cls, purpose: str) -> "Step":
        """Create a unique step that is never treated as a retry of another."""
        return cls(f"{purpose}-{uuid.uuid4().hex}", 0)

    def earlier(self) -> list["Step"]:
        """Return a list containing the writer's previous step, if there is one."""
        return [Step(self.writer, self.number - 1)] if self.number else []

    @property
    def folder_name(self) -> str:
        """The name of the directory that stores the step's rows."""
        return f"step={self.writer}-{self.number}"


@dataclass(frozen=True)
class Version:
    """A table snapshot: the version that wrote each partition, and each writer's last step."""

    number: int
    partitions: Mapping[str, int]
    progress: Mapping[str, int]

    def includes(self, step: Step) -> bool:
        """Return whether the step is committed as of this version."""
        return step.number <= self.progress.get(step.writer, -1)

    def next_step(self, writer: str) -> Step:
        """Return the step after the writer's last committed step in this version."""
        return Step(writer, self.progress.get(writer, -1) + 1)


class _Table:
    compression: str | None = None

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.folder = Folder(spark, path)

    def _write_hidden(self, df: DataFrame, partition_by: str | None = None) -> str:
        staging_dir = f"_pending/{uuid.uuid4().hex}"
        writer = df.selectExpr(*self.columns).write
        path = f"{self.folder.path}/{staging_dir}"
        writer.parquet(path, partitionBy=partition_by, compression=self.compression)
        return staging_dir

    def _read(self, subdirs: Iterable[str]) -> DataFrame:
        paths = [f"{self.folder.path}/{name}" for name in subdirs]
        if not paths:
            empty_query = f"SELECT CAST(NULL AS struct<{self.schema}>) AS row LIMIT 0"
            return self.spark.sql(empty_query).select("row.*")
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).selectExpr(*self.columns)


class AppendTable(_Table):
    """An append-only table with one directory per step, also readable by ``spark.read.parquet``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema)
        self._next_numbers: dict[str, int] = {}

    def holds(self, step: Step) -> bool:
        """Return whether the step has been committed."""
        return self.folder.holds(step.folder_name)

    def steps(self) -> list[Step]:
        """List all committed steps, sorted by writer and number."""
        step_ids = (
            name.removeprefix("step=") for name in self.folder.names(prefix="step=")
        )
        parts = (step_id.rsplit("-", 1) for step_id in step_ids)
        return sorted(Step(writer, int(number)) for writer, number in parts)

    def next_step(self, writer: str) -> Step:
        """Return the step after the writer's last commit. Only its first call lists the steps."""
        if writer not in self._next_numbers:
            numbers = [step.number for step in self.steps() if step.writer == writer]
            self._next_numbers[writer] = max(numbers, default=-1) + 1
        while self.holds(Step(writer, self._next_numbers[writer])):
            self._next_numbers[writer] += 1
        return Step(writer, self._next_numbers[writer])

    def append(self, df: DataFrame, step: Step | None = None) -> None:
        """Append the table's columns from ``df``, unless the step is already committed."""
        step = step or Step.one_off("append")
        if not self.holds(step):
            self.folder.rename(self._write_hidden(df), step.folder_name)

    def read(self, steps: Iterable[Step] | None = None) -> DataFrame:
        """Read all rows, or only those written by ``steps``."""
        if steps is None:
            return self._read([""] if self.folder.exists() else [])
        return self._read(step.folder_name for step in steps)


class PartitionedTable(_Table):
    """Base class for tables with one directory per value of ``partition_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.partition_by = partition_by
        self.sort_by = sort_by
        if self.folder.remember("partitioned_by", partition_by) != partition_by:
            raise ValueError(
                f"the table at {path} is not partitioned by {partition_by}"
            )

    def partitions_in(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df``, as they appear in directory names."""
        value = F.coalesce(
            F.col(self.partition_by).cast("string"), F.lit(_NULL_PARTITION)
        )
        return [
            row[0]
            for row in df.select(self.partition_by).distinct().select(value).collect()
        ]

    def _write_partitions(self, df: DataFrame) -> str:
        # Rebalancing gives a small partition one file and spreads a large one over many tasks.
        df = df.selectExpr(*self.columns).hint("rebalance", self.partition_by)
        df = df.sortWithinPartitions(self.partition_by, *self.sort_by)
        return self._write_hidden(df, self.partition_by)

    def _partitions_at(self, subdir: str) -> list[str]:
        prefix = self._folder_name("")
        return [name.removeprefix(prefix) for name in self.folder.names(subdir, prefix)]

    def _folder_name(self, partition: str) -> str:
        return f"{self.partition_by}={partition}"


class VersionedTable(PartitionedTable):
    """A table in which each write atomically replaces a set of partitions.

    Each write creates a version: a directory with the partitions it wrote and an index of the
    earlier versions that hold the rest. Readers of older versions are unaffected.
    """

    _newest_seen = 0

    def current(self) -> Version:
        """Return the latest version."""
        number = self._newest_seen or max(self._version_numbers(), default=0)
        while self.folder.holds(f"version={number + 1}"):
            number += 1
        self._newest_seen = number
        if number == 0:
            return Version(0, {}, {})
        return Version(
            number, **json.loads(self.folder.read_text(f"version={number}/_index.json"))
        )

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read all rows, or only ``partitions``, as of ``version`` (the latest by default)."""
        version_map = (version or self.current()).partitions
        selected = (
            version_map.keys()
            if partitions is None
            else version_map.keys() & partitions
        )
        return self._read(
            self._subfolder(version_map[name], name) for name in sorted(selected)
        )

    def replace(
        self, base: Version, partitions: Collection[str], df: DataFrame, *steps: Step
    ) -> None:
        """Commit a new version on top of ``base`` that drops ``partitions`` and writes ``df``.

        Any partition present in ``df`` is also replaced. Fails if ``base`` is no longer the latest.
        """
        staging_dir = self._write_partitions(df)
        number = base.number + 1
        version_map = {
            name: base.partitions[name] for name in base.partitions.keys() - partitions
        }
        version_map |= dict.fromkeys(self._partitions_at(staging_dir), number)
        index = {
            "partitions": version_map,
            "progress": {**base.progress, **dict(sorted(steps))},
        }
        self.folder.write_text(
            f"{staging_dir}/_index.json", json.dumps(index, sort_keys=True)
        )
        self.folder.rename(staging_dir, f"version={number}")

    def merge(
        self,
        df: DataFrame,
        *steps: Step,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Merge ``df`` into the table, rewriting only the affected partitions.

        Does nothing if ``steps`` are given and all are already committed. ``combine`` receives the
        union of the existing and new rows and returns the rows to write.
        """
        base = self.current()
        if steps and all(map(base.includes, steps)):
            return
        affected_partitions = self.partitions_in(df) if base.partitions else []
        union_df = df.selectExpr(*self.columns).union(
            self.read(affected_partitions, base)
        )
        self.replace(
            base,
            affected_partitions,
            combine(union_df) if combine else union_df,
            *steps,
        )

    def superseded_folders(self) -> list[str]:
        """List directories the latest version no longer uses, for the storage lifecycle policy."""
        current = self.current()
        return [
            f"{self.folder.path}/{self._subfolder(number, partition)}"
            for number in sorted(self._version_numbers())
            for partition in self._partitions_at(f"version={number}")
            if number < current.number and current.partitions.get(partition) != number
        ]

    def _version_numbers(self) -> list[int]:
        return [
            int(name.removeprefix("version="))
            for name in self.folder.names(prefix="version=")
        ]

    def _subfolder(self, number: int, partition: str) -> str:
        return f"version={number}/{self._folder_name(partition)}"
