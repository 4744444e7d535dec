"""Tables that take batches exactly once, on plain Parquet folders.

Loads and upserts must survive reruns and restarts: a batch that was merged must not be merged again, and a
batch interrupted halfway must leave no trace. Without a transactional table format on the classpath, the
jobs use a ledger:

* every batch writes its parts (for example the typed rows, the quarantined lines and the list of loaded
  files) into a fresh folder ``commits/<uuid>/<part>`` that nothing reads yet;
* the batch then appends one row ``(batch_key, commit_path, seq, committed_at)`` to ``ledger/``. That
  append is the commit point.

Readers only look at folders named in the ledger, so a batch that died before its ledger row is invisible
and is simply done again, into a new folder, on the next run. Asking whether a key is in the ledger makes a
repeated batch a no-op. Nothing is deleted: an abandoned folder from a failed attempt stays unreferenced.

One writer per table is assumed, as for any job that owns its output. The exception is streams with checkpoints of their own:
they may write to one table at the same time, since each works from the batches of its own series only.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

LEDGER_SCHEMA = StructType(
    [
        StructField("batch_key", StringType(), False),
        StructField("commit_path", StringType(), False),
        StructField("seq", LongType(), False),
        StructField("committed_at", TimestampNTZType(), False),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder another place on its file system; without a source, the target is an empty folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(source)):
        fs.mkdirs(path(target))
        return
    fs.mkdirs(path(target).getParent())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")


def _put_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file under a name that readers pass over, then give it its own, so that it appears whole."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = hadoop_path(path)
    hidden = hadoop_path(target.getParent(), f"_{target.getName()}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hidden)
    stream.write(content)
    stream.close()
    if not fs.rename(hidden, target):
        raise OSError(f"cannot move {hidden} to {target}")


class LedgerTable:
    """A folder of committed batches, each holding one or more named parts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/ledger"
        self._rows: list | None = None

    def commits(self) -> DataFrame:
        """The ledger: one row per committed batch."""
        if not path_exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def _commit_rows(self) -> list:
        # The ledger has one small row per batch; it is read whole to find paths, never the data itself.
        # This object keeps its own copy up to date after each commit; batches that others commit meanwhile are not in it.
        if self._rows is None:
            self._rows = self.commits().orderBy("seq").collect()
        return self._rows

    def refresh(self) -> None:
        """Forget the cached ledger, to see commits made by another process."""
        self._rows = None

    def is_committed(self, batch_key: str) -> bool:
        """Whether a batch with this key was already committed."""
        return any(row["batch_key"] == batch_key for row in self._commit_rows())

    def last_key(self) -> str | None:
        """Key of the batch committed last, or None for an empty table."""
        rows = self._commit_rows()
        return rows[-1]["batch_key"] if rows else None

    def commit(
        self,
        batch_key: str,
        parts: dict[str, DataFrame],
        text_parts: dict[str, Callable[[str], None]] | None = None,
    ) -> str | None:
        """Write the parts of a batch and commit it; a key that is already committed is skipped.

        ``parts`` are written as Parquet; ``text_parts`` are writers called with the folder to write to, for
        parts kept in another format. Returns the commit folder, or None when the batch was already there.
        """
        if self.is_committed(batch_key):
            return None
        commit_path = f"{self.root}/commits/{uuid.uuid4().hex}"
        for name, part in parts.items():
            part.write.mode("error").parquet(f"{commit_path}/{name}")
        for name, write in (text_parts or {}).items():
            write(f"{commit_path}/{name}")
        self._record({batch_key: commit_path})
        return commit_path

    def commit_series(
        self, batch_keys: list[str], each: dict[str, Callable[[str], None]], last: dict[str, Callable[[str], None]]
    ) -> None:
        """Write several new batches together and commit all of them in one step.

        ``each`` has the writers of the parts that every batch holds. A writer partitions its folder by ``batch``, the
        batch's place in ``batch_keys`` from 0, and the pieces are then moved to the batches' own folders. The parts in
        ``last`` stand for the whole series and are kept with its last batch.
        """
        base = f"{self.root}/commits/{uuid.uuid4().hex}"
        folders = [f"{base}/{place}" for place in range(len(batch_keys))]
        for name, write in last.items():
            write(f"{folders[-1]}/{name}")
        for name, write in each.items():
            write(f"{base}/{name}")
            for place, folder in enumerate(folders):
                _move_folder(self.spark, f"{base}/{name}/batch={place}", f"{folder}/{name}")
        self._record(dict(zip(batch_keys, folders)))

    def _record(self, commits: dict[str, str]) -> None:
        """Append batches, given as key and commit folder, to the ledger in one write."""
        rows = self._commit_rows()
        seq = (rows[-1]["seq"] + 1) if rows else 1
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        new = [Row(batch_key=key, commit_path=path, seq=seq + i, committed_at=now) for i, (key, path) in enumerate(commits.items())]
        # Written without a Spark job: a stream commits often, and a job for one row would be a good part of each commit.
        entries = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist([row.asDict() for row in new], to_arrow_schema(LEDGER_SCHEMA)), entries)
        name = f"part-{seq:010d}-{uuid.uuid4().hex}.parquet"
        _put_file(self.spark, f"{self.ledger_path}/{name}", entries.getvalue().to_pybytes())
        self._rows = [*rows, *new]

    def part_paths(self, part: str) -> list[str]:
        """Folders of one part over every committed batch, in commit order."""
        return [f"{row['commit_path']}/{part}" for row in self._commit_rows()]

    def part_paths_by_series(self, part: str) -> dict[str, list[str]]:
        """``part_paths`` for each series of batches, whose keys differ only in what follows the last colon."""
        series: dict[str, list[str]] = {}
        for row in self._commit_rows():
            series.setdefault(row["batch_key"].rpartition(":")[0], []).append(f"{row['commit_path']}/{part}")
        return series

    def read_all(self, part: str, schema: StructType | str) -> DataFrame:
        """Union of one part over every committed batch."""
        paths = self.part_paths(part)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_latest(self, part: str, schema: StructType | str) -> DataFrame:
        """One part of the most recent committed batch, for tables kept as whole snapshots."""
        rows = self._commit_rows()
        if not rows:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{rows[-1]['commit_path']}/{part}")
