"""Committed table storage without a table format.

Each write goes to its own version folder, ``{root}/tables/{name}/{version}``; readers only see
a version after a commit record naming it has been appended to ``{root}/commits``. Spark's file
commit protocol makes both the data write and the one-row commit append all-or-nothing, so an
interrupted run leaves at most an uncommitted folder that no reader resolves, and a rerun with
the same version overwrites that folder before committing it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = ("table_name string, version string, path string, row_count bigint, committed_at bigint, "
                 "description string")


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, name: str, version: str) -> str:
        return f"{self.root}/tables/{name}/{version}"

    @property
    def commit_path(self) -> str:
        return f"{self.root}/commits"

    def write(self, df: DataFrame, name: str, version: str, description: str | None = None) -> str:
        """Writes ``df`` as version ``version`` of table ``name`` and commits it, with an
        optional human-readable description kept in the commit record."""
        # A folder of its own for every attempt: what earlier commits name stays as it is.
        path = f"{self.version_path(name, version)}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        rows = self.spark.read.parquet(path).count()
        record = [(name, version, path, rows, time.time_ns() // 1000, description)]
        self.spark.createDataFrame(record, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(self.commit_path)
        return path

    def commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.commit_path)
        except AnalysisException:
            return None

    def current(self, name: str):
        """The latest commit record of ``name`` (a Row), or None. Reads one small log."""
        log = self.commits()
        if log is None:
            return None
        rows = (log.where(F.col("table_name") == name)
                .orderBy(F.col("committed_at").desc(), F.col("version").desc()).limit(1).collect())
        return rows[0] if rows else None

    def read(self, name: str) -> DataFrame | None:
        rec = self.current(name)
        return None if rec is None else self.spark.read.parquet(rec.path)


BUCKET_COMMIT_SCHEMA = "version string, bucket int, path string, row_count bigint, committed_at bigint"
_INDEX = -1


class BucketedTable:
    """A table kept as hash buckets of a key, in which the rows of given keys can be replaced.

    Rows live in ``{root}/data/v={version}/_bucket={b}`` folders. Beside them lies an index that says
    what the rows were built from. One appended commit record per changed bucket and one for the index name the
    folders that are current; all of them are in one file, so that a stopped run leaves the previous table and
    index intact and a rerun starts from both.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int = 256):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = buckets

    @property
    def commit_path(self) -> str:
        return f"{self.root}/commits"

    def _latest(self) -> dict[int, tuple[str | None, int]]:
        try:
            log = self.spark.read.schema(BUCKET_COMMIT_SCHEMA).json(self.commit_path)
        except AnalysisException:
            return {}
        last = log.groupBy("bucket").agg(F.max_by(F.struct("path", "row_count"), F.struct("committed_at", "version")).alias("r"))
        return {r.bucket: (r.r.path, r.r.row_count) for r in last.collect()}

    def current(self) -> dict[int, tuple[str | None, int]]:
        """The folder and row count of each bucket; at most ``buckets`` entries."""
        return {b: r for b, r in self._latest().items() if b != _INDEX}

    def read(self) -> DataFrame | None:
        paths = [path for path, n in self.current().values() if n]
        return self.spark.read.parquet(*paths) if paths else None

    def row_count(self) -> int:
        return sum(n for _, n in self.current().values())

    def index(self) -> DataFrame | None:
        """The index that belongs to the current rows."""
        path, _ = self._latest().get(_INDEX, (None, 0))
        return self.spark.read.parquet(path) if path else None

    def stage_index(self, index: DataFrame) -> str:
        """Stores an index; it takes effect when :meth:`replace` names its path."""
        path = f"{self.root}/index/{uuid.uuid4().hex}"
        index.write.parquet(path)
        return path

    def replace(self, keys: DataFrame, rows: DataFrame, index_path: str) -> int:
        """Puts ``rows`` in place of all rows with the given distinct keys; returns the table's row count.

        ``rows`` are computed once. Only buckets that hold one of the keys are written.
        """
        bucket = F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")
        touched = [r[0] for r in keys.select(bucket).distinct().collect()]
        version = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        data = f"{self.root}/data/v={version}"
        counts = {}
        if touched:
            stored = [path for b, (path, n) in self.current().items() if n and b in touched]
            if stored:
                rows = rows.unionByName(self.spark.read.parquet(*stored).join(keys, self.key, "left_anti"))
            tagged = rows.withColumn("_bucket", bucket)
            # One file per bucket, or several for a large one.
            tagged.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(data)
            counts = dict(self.spark.read.schema(tagged.schema).parquet(data).groupBy("_bucket").count().collect())
        self._commit(version, {b: (f"{data}/_bucket={b}" if b in counts else None, counts.get(b, 0)) for b in touched}
                     | {_INDEX: (index_path, 0)})
        return self.row_count()

    def clear(self) -> None:
        """Leaves no rows and no index."""
        self._commit(f"{time.time_ns()}", {b: (None, 0) for b in self._latest()})

    def _commit(self, version: str, buckets: dict[int, tuple[str | None, int]]) -> None:
        now = time.time_ns() // 1000
        records = [(version, b, path, n, now) for b, (path, n) in buckets.items()]
        if records:
            (self.spark.createDataFrame(records, BUCKET_COMMIT_SCHEMA).coalesce(1)
             .write.mode("append").json(self.commit_path))
