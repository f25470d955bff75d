"""Tables kept in parts by a hash of their key, so that an upsert rewrites only the parts it touches.

Each part is a folder of the table's own; its name tells the part and how many there are, so
the commit log needs nothing more.  A table that was appended to or compacted since is no
longer in parts, and is then upserted as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .store import TableStore

_FOLDER = re.compile(r"/part_of_(\d+)=(\d+)$")


def split_by_key(store: TableStore, table: str, key: str, count: int = 64) -> None:
    """Write a table again in `count` parts and publish them in place of what it was."""
    parts = KeyParts(store, table, key, count, {})
    rows = store.read(table)
    parts.replace(parts.touched_by(rows), rows)


@dataclass(frozen=True)
class KeyParts:
    """The parts of a table and their folders; a part without rows may have none."""

    store: TableStore
    table: str
    key: str
    count: int
    folders: dict[int, str]

    @classmethod
    def of(cls, store: TableStore, table: str, key: str) -> KeyParts | None:
        """The table's parts, or None if it isn't kept in parts."""
        paths = store.current_paths(table)
        found = [_FOLDER.search(path) for path in paths]
        if not all(found) or len({match[1] for match in found}) != 1:
            return None
        return cls(store, table, key, int(found[0][1]), {int(match[2]): path for match, path in zip(found, paths, strict=True)})

    def _number(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.count)).cast("int")

    def touched_by(self, rows: DataFrame) -> list[int]:
        """Parts that hold, or would hold, the keys of these rows."""
        return sorted(row.part for row in rows.select(self._number().alias("part")).distinct().collect())

    def read(self, parts: Iterable[int]) -> DataFrame:
        """The rows of some parts."""
        paths = [self.folders[part] for part in parts if part in self.folders]
        if paths:
            return self.store.spark.read.parquet(*paths)
        return self.store.read(self.table).limit(0)

    def rows_outside(self, parts: Iterable[int]) -> int:
        """Number of rows in all other parts, known from the files' footers."""
        return self.read(self.folders.keys() - set(parts)).count()

    def replace(self, parts: list[int], rows: DataFrame) -> None:
        """Publish the new rows of some parts, at least one row each; the others' files stay."""
        if not parts:
            return
        name = f"part_of_{self.count}"
        path = self.store.stage(self.table, rows.withColumn(name, self._number()).repartition(name), partition_by=[name])
        folders = self.folders | {part: f"{path}/{name}={part}" for part in parts}
        self.store.restate(self.table, [(folders[part], None) for part in sorted(folders)])
