"""Tables stored as numbered Parquet directories (parts).

Each part is committed atomically and is immutable. Adding an existing part number is a no-op, so
it is safe to retry an interrupted merge or replay a micro-batch.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from buyerlens.schema import to_ddl
from buyerlens.sources.storage import Location
from buyerlens.sources.tables import create_small_table


class AppendOnlyTable:
    """An append-only table whose parts can be further partitioned by column.

    The parts are ordinary partitions, so other jobs can read the directory with
    ``spark.read.parquet``.
    """

    _PREFIX = "part="

    def __init__(
        self,
        folder: Location,
        column_types: Mapping[str, str],
        partition_by: Sequence[str] = (),
    ) -> None:
        self._folder = folder
        self._types = column_types
        self._partition_by = list(partition_by)

    def numbers(self, after: int = -1) -> list[int]:
        """Return the committed part numbers greater than ``after``, in ascending order."""
        part_numbers = (
            int(name.removeprefix(self._PREFIX)) for name in self._folder.names()
        )
        return [part_number for part_number in part_numbers if part_number > after]

    def last_number(self) -> int:
        """Return the highest committed part number, or -1 if there are no parts."""
        return max(self.numbers(), default=-1)

    def add(
        self,
        part_number: int,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
    ) -> bool:
        """Commit a part. Return False without evaluating ``df`` if the part already exists.

        ``check`` receives the staged rows and can raise an exception to abort the commit.
        """

        def write_part(staging_dir: Location) -> None:
            df.select(*self._types).write.partitionBy(self._partition_by).parquet(
                staging_dir.path
            )
            if check:
                check(self._scan(staging_dir, [staging_dir]))

        return self._part(part_number).publish(write_part)

    def read(self, part_numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the given parts, or all parts by default."""
        selected = self.numbers() if part_numbers is None else part_numbers
        return self._scan(
            self._folder, [self._part(part_number) for part_number in selected]
        )

    def _part(self, part_number: int) -> Location:
        return self._folder / f"{self._PREFIX}{part_number:012d}"

    def _scan(self, base_dir: Location, parts: Sequence[Location]) -> DataFrame:
        if not parts:
            return create_small_table(base_dir.spark, [], self._types)
        reader = base_dir.spark.read.schema(to_ddl(self._types)).option(
            "basePath", base_dir.path
        )
        return reader.parquet(*[part.path for part in parts]).select(*self._types)


class SnapshotTable(AppendOnlyTable):
    """A versioned table in which each part is a full snapshot that supersedes the previous one.

    Other jobs read :meth:`current_path`, the highest-numbered directory. The directories are not
    named as partitions, so Spark refuses to read them all as one table. Superseded versions are
    neither read nor deleted here, and can be removed as soon as no other job is reading them.
    """

    _PREFIX = "version-"

    def read_last(self) -> DataFrame:
        """Read the current version."""
        return self.read(self.numbers()[-1:])

    def current_path(self) -> str | None:
        """Return the Parquet path of the current version, or None if there is none."""
        return next((self._part(version).path for version in self.numbers()[-1:]), None)

    def superseded_paths(self) -> list[str]:
        """Return the paths of all earlier versions."""
        return [self._part(version).path for version in self.numbers()[:-1]]


class MergeOnReadTable:
    """A keyed table that supports small upserts without a full rewrite.

    Updates are appended, and ``merge_fn`` reduces them to one row per key at read time. Every
    ``snapshot_every`` updates, the table is compacted into a snapshot to keep reads fast. The raw
    updates contain duplicate keys, so other jobs should read a :meth:`snapshot`.
    """

    def __init__(
        self,
        folder: Location,
        column_types: Mapping[str, str],
        merge_fn: Callable[[DataFrame], DataFrame],
        snapshot_every: int = 20,
    ) -> None:
        self._updates = AppendOnlyTable(folder / "updates", column_types)
        self._snapshots = SnapshotTable(folder / "snapshots", column_types)
        self._merge = merge_fn
        self._snapshot_every = snapshot_every

    def add(self, part_number: int, df: DataFrame) -> bool:
        """Commit the next update. Return False without evaluating ``df`` if it already exists."""
        added = self._updates.add(part_number, df)
        if (part_number + 1) % self._snapshot_every == 0:
            self._snapshots.add(part_number, self.read())
        return added

    def snapshot(self) -> str | None:
        """Return the path of an up-to-date snapshot with one row per key, writing it if needed."""
        if (part_number := self._updates.last_number()) >= 0:
            self._snapshots.add(part_number, self.read())
        return self._snapshots.current_path()

    def read(self) -> DataFrame:
        """Merge the latest snapshot with any later updates and return one row per key."""
        snapshot_version = self._snapshots.last_number()
        df = self._updates.read(self._updates.numbers(after=snapshot_version))
        if snapshot_version >= 0:
            df = self._snapshots.read([snapshot_version]).unionByName(df)
        return self._merge(df)
