"""Versioned Parquet tables for the mart, reports, snapshots and models.

Each write lands in a new folder and becomes visible only when a commit row is
appended to the table's commit log, so a job that dies mid-write leaves the
previous version readable and a rerun simply commits a newer version.  Nothing
is ever deleted.  A table may be split into named parts (one per snapshot
month, say); a write replaces only the part it names.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# ``path`` stands in logs written before a version could have several folders.
_COMMIT_SCHEMA = "part string, version string, path string, paths array<string>"
_WHOLE = "_whole"


class TableStore:
    """Tables under one root folder, which must be shared storage on a cluster."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commit_dir(self, name: str) -> str:
        return f"{self._table_dir(name)}/_commits"

    def new_path(self, name: str, part: str | None = None) -> str:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return f"{self._table_dir(name)}/data/{part or _WHOLE}/{version}"

    def commit(self, name: str, paths: str | list[str], part: str | None = None) -> None:
        """Makes one folder, or several together, the newest version of ``name`` (or of its ``part``)."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        row = [(part or _WHOLE, version, None, [paths] if isinstance(paths, str) else paths)]
        (self.spark.createDataFrame(row, _COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").json(self._commit_dir(name)))

    def write(self, name: str, df: DataFrame, part: str | None = None) -> str:
        """Writes ``df`` as the newest version of ``name`` (or of its ``part``)."""
        path = self.new_path(name, part)
        df.write.mode("errorifexists").parquet(path)
        self.commit(name, path, part)
        return path

    def latest_paths(self, name: str) -> dict[str, list[str]]:
        """Newest committed folders of each part; empty when nothing is committed."""
        try:
            commits = self.spark.read.schema(_COMMIT_SCHEMA).json(self._commit_dir(name))
            folders = F.coalesce("paths", F.array("path"))
            newest = commits.groupBy("part").agg(F.max_by(folders, "version").alias("paths"))
            return {r.part: r.paths for r in newest.collect()}
        except AnalysisException:
            return {}

    def read_parts(self, name: str, parts: set[str], schema=None) -> DataFrame | None:
        """Newest version of the named ``parts`` of ``name``; None if none is committed."""
        paths = [p for part, folders in self.latest_paths(name).items() if part in parts for p in folders]
        if not paths:
            return None
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*sorted(paths))

    def exists(self, name: str) -> bool:
        return bool(self.latest_paths(name))

    def read(self, name: str) -> DataFrame:
        paths = self.latest_paths(name)
        if not paths:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(*sorted(sum(paths.values(), [])))

    def register(self, name: str) -> DataFrame:
        """Makes the newest version of ``name`` visible to SQL as a view of that name."""
        df = self.read(name)
        df.createOrReplaceTempView(name)
        return df

    def model_path(self, name: str) -> str:
        """Newest committed folder of a model saved with ``commit``."""
        paths = self.latest_paths(name)
        if not paths:
            raise FileNotFoundError(f"model {name!r} has no committed version under {self.root}")
        return paths[_WHOLE][0]


def default_store_root(spark: SparkSession, inputs: str) -> str:
    """Store folder for jobs over the raw tables at ``inputs``.

    Uses ``spark.martcraft.store.root`` when the session sets it, else a folder in the
    session's warehouse, which clusters place on shared storage.  Inputs at
    different paths get different folders, so their tables never mix.
    """
    base = spark.conf.get("spark.martcraft.store.root", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/martcraft"
    tag = hashlib.sha1(inputs.rstrip("/").encode()).hexdigest()[:12]
    leaf = inputs.rstrip("/").rsplit("/", 1)[-1] or "root"
    return f"{base.rstrip('/')}/{leaf}-{tag}"


def store_for(spark: SparkSession, inputs: str) -> TableStore:
    return TableStore(spark, default_store_root(spark, inputs))
