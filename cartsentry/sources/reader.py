"""Reading source tables by logical name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartsentry.sources.schemas import SOURCE_TABLES, check_sources


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Reads a Parquet table (a file or a folder of files) whatever its columns."""
    return spark.read.parquet(location)


class Sources:
    """The operational sources of one run, read lazily from ``{root}/{name}.parquet``.

    Reads are lazy: only the columns and row groups a plan needs are scanned, because Catalyst
    pushes projections and filters into the Parquet reader.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def frames(self, tables=SOURCE_TABLES) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in tables}

    def validate(self, tables=SOURCE_TABLES) -> None:
        """Fails before any work if a required column is missing or mistyped."""
        check_sources(self.frames(tables), tables)
