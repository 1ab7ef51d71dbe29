"""Append-only versions: outputs are never overwritten or deleted.

Every write goes to a fresh folder; a one-row append to a log then makes it the
current version. The log row is the commit point: a stop before it leaves the
previous version current and the half-written folder unreferenced, so readers
never see partial output. Replacing a table on a rerun means committing a new
version, and a commit id already in the log is skipped, so replays are no-ops.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citypulse.sources.tables import read_stored

_LOG_SCHEMA = "commit_id string, seq long, folder string"


class VersionLog:
    """The commit log of versions kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame:
        return read_stored(self.spark, f"{self.root}/_log", _LOG_SCHEMA)

    def head(self):
        rows = self._log().orderBy(F.col("seq").desc()).limit(1).collect()
        return rows[0] if rows else None

    def committed(self, commit_id: str) -> bool:
        return self._log().where(F.col("commit_id") == commit_id).limit(1).count() > 0

    def current(self) -> str | None:
        head = self.head()
        return head["folder"] if head else None

    def folders(self) -> list[str]:
        """Every committed folder, oldest first, for tables whose commits add rows."""
        return [r["folder"] for r in self._log().orderBy("seq").collect()]

    def new_folder(self) -> str:
        return f"{self.root}/v-{uuid.uuid4().hex}"

    def commit(self, folder: str, commit_id: str | None = None) -> None:
        head = self.head()
        seq = head["seq"] + 1 if head else 0
        row = [(commit_id or folder.rsplit("/", 1)[-1], seq, folder)]
        self.spark.createDataFrame(row, _LOG_SCHEMA).write.mode("append").parquet(f"{self.root}/_log")


class SlotTable:
    """A table replaced whole by each commit, as a new version."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.schema = schema
        self.log = VersionLog(spark, root)

    def committed(self, commit_id: str) -> bool:
        return self.log.committed(commit_id)

    def read(self) -> DataFrame:
        folder = self.log.current()
        if folder is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(folder)

    def commit(self, content: DataFrame, commit_id: str) -> bool:
        """Store ``content`` as the table under ``commit_id``; False if already committed."""
        if self.committed(commit_id):
            return False
        folder = self.log.new_folder()
        content.write.mode("errorifexists").parquet(folder)
        self.log.commit(folder, commit_id)
        return True
