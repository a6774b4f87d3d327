"""A table with tiered compaction, so append cost scales with batch size, not table size."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rotorline.sources.tables import PartitionedTable, Step

FAN_IN = 10


class _CompactionGroup(NamedTuple):
    """Up to ``FAN_IN`` directories in one partition that are compacted together."""

    tier: int
    number: int
    folders: list[str]


class TieredTable(PartitionedTable):
    """A table that appends partial results, merges them on read and compacts them periodically.

    ``combine`` reduces a partition's rows and must give the same result however batches are
    grouped. If omitted, rows are stored unchanged. Each batch adds one directory per affected
    partition. Every ten directories in a tier are compacted into one in the next tier, committed
    by a single rename. A row is therefore rewritten about log10(batches) times, and a reader opens
    at most ten directories per tier. As in a stream, only the latest step may be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str,
        sort_by: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, path, schema, partition_by, sort_by)
        self._combine = combine or (lambda df: df)

    def append(self, df: DataFrame, step: Step, combined: bool = False) -> None:
        """Append ``df`` idempotently. A retry commits only the step's missing partitions."""
        df = df.selectExpr(*self.columns)
        staging = self._write_partitions(df if combined else self._combine(df))
        runs = {
            partition: self._open_runs(partition)
            for partition in self._partitions_at(staging)
        }
        pending = {
            partition: open_runs
            for partition, open_runs in runs.items()
            if not any(
                folder.endswith(f"/{step.folder_name}")
                for folder in open_runs[-1].folders
            )
        }
        self._compact(pending)
        for partition, open_runs in pending.items():
            self._publish(staging, partition, 0, open_runs[-1].number, step)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all or the given partitions, merging only those with multiple directories."""
        folders = self._folders(partitions)
        merged = self._read(paths[0] for paths in folders if len(paths) == 1)
        to_merge = [folder for paths in folders if len(paths) > 1 for folder in paths]
        return (
            merged.unionByName(self._combine(self._read(to_merge)))
            if to_merge
            else merged
        )

    def superseded_folders(self) -> list[str]:
        """List the directories of already compacted runs, for the storage retention policy."""
        return [
            f"{self.folder.path}/{self._run_folder(partition, run.tier, run_no)}"
            for partition in self._partitions_at(".")
            for run in self._open_runs(partition)
            for run_no in range(run.number)
        ]

    def _folders(self, partitions: Collection[str] | None) -> list[list[str]]:
        return [
            [folder for run in self._open_runs(partition) for folder in run.folders]
            for partition in (
                self._partitions_at(".") if partitions is None else partitions
            )
        ]

    def _open_runs(self, partition: str) -> list[_CompactionGroup]:
        """Return the uncompacted run of each tier, highest tier first.

        Their directory counts act as the digits of a base-``FAN_IN`` counter.
        """
        runs, run_no = [], 0
        for tier in reversed(
            range(len(self.folder.names(self._folder_name(partition))) or 1)
        ):
            run_path = self._run_folder(partition, tier, run_no)
            folders = [
                f"{run_path}/{name}" for name in self.folder.names(run_path, "step=")
            ]
            runs.append(_CompactionGroup(tier, run_no, folders))
            run_no = run_no * FAN_IN + len(folders)
        return runs

    def _compact(self, open_runs: dict[str, list[_CompactionGroup]]) -> None:
        """Compact full runs, highest tier first, updating ``open_runs`` in place."""
        while full_runs := {
            partition: run
            for partition, runs in open_runs.items()
            for run in reversed(runs)
            if len(run.folders) == FAN_IN
        }:
            df = self._read(
                folder for run in full_runs.values() for folder in run.folders
            )
            staging = self._write_partitions(self._combine(df))
            for partition, run in full_runs.items():
                step = Step("compaction", run.number)
                self._publish(
                    staging, partition, run.tier + 1, run.number // FAN_IN, step
                )
                open_runs[partition] = self._open_runs(partition)

    def _publish(
        self, staging: str, partition: str, tier: int, run_no: int, step: Step
    ) -> None:
        target_path = f"{self._run_folder(partition, tier, run_no)}/{step.folder_name}"
        self.folder.rename(f"{staging}/{self._folder_name(partition)}", target_path)

    def _run_folder(self, partition: str, tier: int, run_no: int) -> str:
        return f"{self._folder_name(partition)}/tier={tier}/run={run_no}"
