"""A folder of Parquet tables with atomic replace and append.

Each table is a folder of numbered segments.  A segment is one Spark write;
it counts only once Spark has committed it (its ``_SUCCESS`` marker exists),
so a job that stops half way leaves nothing a reader can see.  A ``base``
segment replaces everything before it; an ``append`` segment adds rows.
Readers take the newest committed base and the appends after it, which makes
replacing a table atomic from a reader's point of view.  One writer per
table is assumed; segments are never rewritten.

A replaced copy stays until ``free_replaced`` removes it.  A reader that needs a
copy for longer takes it with ``reading``, which leaves a note in the store:
no copy that such a note names is removed, whichever process reads it.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SEGMENT = re.compile(r"^seg-(\d{8})-(base|append)$")


class TableStore:
    """Tables under one root folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._written: set[str] = set()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- layout -----------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _segment_names(self, name: str) -> list[tuple[int, str, str]]:
        """All segment folders of a table (committed or not), oldest first: one listing."""
        path = self._Path(self.table_dir(name))
        if not self._fs.exists(path):
            return []
        found = []
        for status in self._fs.listStatus(path):
            seg = status.getPath().getName()
            m = _SEGMENT.match(seg)
            if m:
                found.append((int(m.group(1)), m.group(2), f"{self.table_dir(name)}/{seg}"))
        return sorted(found)

    def _committed(self, segment_path: str) -> bool:
        return self._fs.exists(self._Path(f"{segment_path}/_SUCCESS"))

    def _next_segment(self, name: str, kind: str) -> str:
        path = f"{self.table_dir(name)}/seg-{self.newest_segment(name) + 1:08d}-{kind}"
        self._written.add(path)
        return path

    def newest_segment(self, name: str) -> int:
        """The number of the table's last write; 0 before the first."""
        segments = self._segment_names(name)
        return segments[-1][0] if segments else 0

    def live_paths(self, name: str) -> list[str]:
        """The newest committed base and the committed appends after it.

        Commit markers are checked from the newest segment backwards only as
        far as that base, so a table with a long history costs one listing.
        """
        segments = self._segment_names(name)
        for i in range(len(segments) - 1, -1, -1):
            _, kind, path = segments[i]
            if kind == "base" and self._committed(path):
                return [path] + [p for _, k, p in segments[i + 1:] if k == "append" and self._committed(p)]
        return []

    # -- reads ------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self.live_paths(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        paths = self.live_paths(name)
        if not paths:
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def rows_appended(self, name: str, after: int) -> int:
        """Rows that appends later than segment ``after`` added (a count of file footers)."""
        live = set(self.live_paths(name))
        paths = [path for number, kind, path in self._segment_names(name) if kind == "append" and number > after and path in live]
        return self.spark.read.parquet(*paths).count() if paths else 0

    def copies(self, name: str) -> int:
        """How many whole copies of the table's data lie in the store, the current one included."""
        return sum(kind == "base" and self._committed(path) for _, kind, path in self._segment_names(name))

    @contextmanager
    def reading(self, name: str) -> Iterator[DataFrame]:
        """The table as it is now. Until the block ends, no one frees that copy.

        The note is left before the copy is checked to be there, and ``free_replaced``
        hides a copy before it looks for notes, so one of the two always gives way.
        """
        while True:
            paths = self.live_paths(name)
            if not paths:
                raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
            note = self._Path(f"{self.root}/_readers/{name}/{self._number(paths[0]):08d}-{uuid.uuid4().hex}")
            self._fs.create(note).close()
            try:
                if self._committed(paths[0]):
                    yield self.spark.read.parquet(*paths)
                    return
            finally:
                self._fs.delete(note, False)

    @staticmethod
    def _number(path: str) -> int:
        return int(_SEGMENT.match(path.rsplit("/", 1)[1])[1])

    def _in_use(self, name: str, hours: float) -> set[int]:
        """The copies that readers use. Notes left longer ago than ``hours`` come from readers that ended without notice."""
        folder = self._Path(f"{self.root}/_readers/{name}")
        if not self._fs.exists(folder):
            return set()
        since = (time.time() - 3600 * hours) * 1000
        return {int(s.getPath().getName()[:8]) for s in self._fs.listStatus(folder) if s.getModificationTime() >= since}

    # -- writes -----------------------------------------------------------
    def free_replaced(self, name: str, reader_hours: float = 24) -> int:
        """Remove the copies of ``name`` that this store object wrote and has since replaced.

        A copy in use stays, with the rows appended to it, for a later call. So does whatever
        other processes wrote. Returns the number of segments removed.
        """
        live = self.live_paths(name)
        freed, base = 0, 0
        for number, kind, path in self._segment_names(name) if live else []:
            base = number if kind == "base" else base
            if number >= self._number(live[0]) or path not in self._written:
                continue
            mark, hidden = self._Path(f"{path}/_SUCCESS"), self._Path(f"{path}/_REPLACED")
            self._fs.rename(mark, hidden)
            if base in self._in_use(name, reader_hours):
                self._fs.rename(hidden, mark)
            else:
                self._fs.delete(self._Path(path), True)
                self._written.discard(path)
                freed += 1
        return freed

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace rows and schema; readers see the old or the new table."""
        df.write.mode("errorifexists").parquet(self._next_segment(name, "base"))
        return self.read(name)

    def replace_files(self, name: str, write: Callable[[str], None]) -> str:
        """Replace a table kept in another format; ``write`` is given the folder to fill. Returns that folder once it counts."""
        write(self._next_segment(name, "base"))
        return self.live_paths(name)[0]

    def replace_part(self, name: str, part: str, df: DataFrame) -> None:
        """Replace one part of a table, a table of its own, and leave the others as they are."""
        self.replace(f"{name}/{part}", df)

    def read_parts(self, name: str) -> DataFrame:
        """All parts of a table together."""
        folder = self._Path(self.table_dir(name))
        parts = sorted(s.getPath().getName() for s in self._fs.listStatus(folder)) if self._fs.exists(folder) else []
        paths = [path for part in parts for path in self.live_paths(f"{name}/{part}")]
        if not paths:
            raise FileNotFoundError(f"table {name!r} has no part under {self.root}")
        return self.spark.read.parquet(*paths)

    def compact(self, name: str, files: int | None = None) -> DataFrame:
        """Rewrite the live rows of ``name`` as one base segment (optionally
        ``files`` files), so readers list one segment instead of one per
        earlier load.  Older segments are left in place, unread."""
        current = self.read(name)
        return self.replace(name, current.repartition(files) if files else current)

    def materialize(self, name: str, query: str) -> DataFrame:
        """Rebuild table ``name`` from a Spark SQL query over registered views.

        The query is evaluated fully before the new segment is committed, so
        a table may be rebuilt from a query that reads its own older version.
        """
        return self.replace(name, self.spark.sql(query))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows to an existing table (column order follows the table)."""
        if not self.exists(name):
            raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
        schema = self.read(name).schema
        df.select(*[f.name for f in schema.fields]).write.mode("errorifexists") \
            .parquet(self._next_segment(name, "append"))

    def create_if_absent(self, name: str, schema: T.StructType,
                         initial: DataFrame | None = None) -> bool:
        """Create a typed table unless it exists; returns True if created.

        ``initial`` seeds a new table with rows of an earlier store (for
        instance when moving from another database); an existing table and
        its rows are left untouched.
        """
        if self.exists(name):
            return False
        if initial is None:
            initial = self.spark.createDataFrame([], schema)
        else:
            initial = initial.select(*[initial[f.name].cast(f.dataType).alias(f.name)
                                       for f in schema.fields])
        initial.write.mode("errorifexists").parquet(self._next_segment(name, "base"))
        return True
