"""Crash-safe overwrites of partitions with data derived from those same partitions.

Spark swaps partitions one at a time, so a crash partway through could lose the only copy of some rows. A rewrite
therefore stages a full copy of the new partitions alongside the table and marks it ``ready``. Once the copy has
been swapped in it is marked ``published``. Until then, those partitions are read from the staged copy, and if
the writer crashes, the next writer completes the swap.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillstream import folders
from tillstream.schemas import to_ddl
from tillstream.sinks.tables import PartitionedTable, Partitions

# A partition is fragmented when it has more files than this and they are small on average.
MAX_SMALL_FILES = 100
_SMALL_FILE_BYTES = 4 * 1024**2


@dataclass(frozen=True)
class RewritableTable(PartitionedTable):
    """A table with crash-safe partition rewrites. Multiple writers can share it if their partitions are disjoint."""

    writer: str = field(default="main", kw_only=True)

    def read(
        self, spark: SparkSession, partitions: Partitions | None = None
    ) -> DataFrame:
        # Check for unpublished rewrites both before and after listing files, to detect any concurrent swap.
        unpublished = self._unpublished(spark)
        rows = self._read_in_place(spark, partitions)
        for staged, rewritten in (unpublished | self._unpublished(spark)).items():
            is_staged = self.belongs_in(
                [
                    value
                    for value in rewritten
                    if partitions is None or value in partitions
                ]
            )
            rows = rows.filter(~is_staged).union(
                self._staged_rows(spark, staged).filter(is_staged)
            )
        return rows

    def partitions(self, spark: SparkSession) -> set[str | None]:
        """Return the partitions that may contain rows."""
        return set(self.stored_partitions(spark)).union(
            *self._unpublished(spark).values()
        )

    def recover(self, spark: SparkSession) -> None:
        """Complete any interrupted rewrite. Writers call this before modifying the table."""
        for staged, rewritten in self._unpublished(spark).items():
            self._publish(spark, staged, rewritten)

    def rewrite(self, content: DataFrame, partitions: Partitions) -> None:
        """Overwrite the given partitions with ``content``."""
        spark = content.sparkSession
        with folders.staging_folder(spark, self._staging) as staged:
            content.selectExpr(*self.schema).write.parquet(f"{staged}/rows")
            folders.write_json(spark, f"{staged}/partitions", list(partitions))
            folders.rename(spark, f"{staged}/partitions", f"{staged}/ready")
            self._publish(spark, staged, partitions)

    def compact(
        self,
        spark: SparkSession,
        partitions: Partitions | None = None,
        max_files: int | None = None,
    ) -> None:
        """Compact any of the given partitions that have accumulated too many small files from appends."""
        self.recover(spark)
        self._rewrite_as_read(
            spark, self._fragmented(spark, partitions, max_files or MAX_SMALL_FILES)
        )

    def _rewrite_as_read(self, spark: SparkSession, partitions: Partitions) -> None:
        if partitions:
            self.rewrite(self.read(spark, partitions), partitions)

    def _read_in_place(
        self, spark: SparkSession, partitions: Partitions | None
    ) -> DataFrame:
        return super().read(spark, partitions)

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staging/{self.writer}"

    def _unpublished(self, spark: SparkSession) -> dict[str, Partitions]:
        """Map the path of each ready but unpublished staged copy to the partitions that it replaces."""
        staging_paths = (
            f"{self._staging}/{name}"
            for name in folders.list_names(spark, self._staging)
        )
        ready_paths = (
            staged
            for staged in staging_paths
            if folders.exists(spark, f"{staged}/ready")
        )
        return {
            staged: folders.read_json(spark, f"{staged}/ready")
            for staged in ready_paths
        }

    def _staged_rows(self, spark: SparkSession, staged: str) -> DataFrame:
        return spark.read.schema(to_ddl(self.schema)).parquet(f"{staged}/rows")

    def _fragmented(
        self, spark: SparkSession, partitions: Partitions | None, max_files: int
    ) -> set[str | None]:
        fragmented = set()
        for value, folder in self.folders_of(spark, partitions).items():
            file_count, total_bytes = folders.get_disk_usage(spark, folder)
            if file_count > max_files and total_bytes < file_count * _SMALL_FILE_BYTES:
                fragmented.add(value)
        return fragmented

    def _publish(
        self, spark: SparkSession, staged: str, partitions: Partitions
    ) -> None:
        self._swap_in(self._staged_rows(spark, staged), partitions)
        folders.rename(spark, f"{staged}/ready", f"{staged}/published")

    def _swap_in(self, content: DataFrame, partitions: Partitions) -> None:
        self.replace(content, partitions)
