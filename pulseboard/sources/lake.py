"""Layer tables: path datasets with catalog tables over them.

Each layer table is written once, as a Parquet dataset below the shared
storage root, and registered as an external catalog table over that same
path. Path readers and catalog readers see the same files, and a restarted
application with an empty catalog re-registers the tables idempotently.

A full replacement writes a new version folder (``v=<time>-<id>``) and then
points the catalog table at it; readers take the newest committed version.
The switch is atomic, a result computed from the table itself needs no
staging, and a DataFrame that still reads an earlier version keeps working.
Tables maintained by partition overwrite (incremental loads, stream sinks)
are written in place, because replacing a partition is what makes their
writes idempotent.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pulseboard.session import dataset_key, ensure_checkpoint_dir, storage_root


VERSION_PREFIX = "v="


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


class Lake:
    """One namespace of layer tables below a storage root."""

    def __init__(self, spark: SparkSession, root: str, namespace: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.fmt = fmt

    @classmethod
    def for_input(cls, spark: SparkSession, data_dir: str, root: str | None = None, suffix: str = "") -> "Lake":
        """The namespace that holds the layers derived from one input folder."""
        ensure_checkpoint_dir(spark)
        base = root or (storage_root(spark) + "/pulseboard")
        return cls(spark, base, dataset_key(data_dir) + suffix)

    # -- locations -------------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{self.namespace}/{table}"

    def name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _committed(self, path: str) -> bool:
        fs, p = self._fs(path + "/_SUCCESS")
        return bool(fs.exists(p))

    def versions(self, table: str) -> list[str]:
        """Committed version folders of a versioned table, oldest first."""
        fs, p = self._fs(self.path(table))
        if not fs.exists(p):
            return []
        names = [
            st.getPath().getName()
            for st in fs.listStatus(p)
            if st.isDirectory() and st.getPath().getName().startswith(VERSION_PREFIX)
        ]
        return sorted(n for n in names if self._committed(self.path(table) + "/" + n))

    def current_path(self, table: str) -> str | None:
        """Where the table's current rows are, or None when it was never written."""
        try:
            versions = self.versions(table)
        except Exception:  # no JVM gateway (Spark Connect): fall back to a schema probe
            return self.path(table) if self._readable_path(self.path(table)) else None
        if versions:
            return self.path(table) + "/" + versions[-1]
        return self.path(table) if self._in_place_exists(table) else None

    def _in_place_exists(self, table: str) -> bool:
        """A table written in place: a _SUCCESS marker, or committed partition folders.

        A dynamic partition overwrite moves finished partition folders into
        place only at commit (and leaves no marker at the root), so a visible
        partition folder is committed data too.
        """
        fs, p = self._fs(self.path(table))
        if not fs.exists(p):
            return False
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name == "_SUCCESS" or (status.isDirectory() and "=" in name and not name.startswith((".", "_"))):
                return True
        return False

    def exists(self, table: str) -> bool:
        """True when a write of the table has committed."""
        return self.current_path(table) is not None

    def _readable_path(self, path: str) -> bool:
        try:
            self.spark.read.format(self.fmt).load(path).schema
            return True
        except Exception:
            return False

    # -- namespace and catalog -------------------------------------------
    def create_namespace(self) -> None:
        """Create the namespace that holds the layers, if absent."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote(self.namespace)} LOCATION '{self.root}/{self.namespace}'"
        )

    def register(self, table: str) -> None:
        """Point the catalog table at the table's current rows."""
        self.create_namespace()
        name = _quote(self.name(table))
        self.drop_table(table)
        self.spark.sql(f"CREATE TABLE {name} USING {self.fmt} LOCATION '{self.current_path(table)}'")

    def drop_table(self, table: str) -> None:
        """Drop the catalog entry if present; the stored files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {_quote(self.name(table))}")

    # -- writes ----------------------------------------------------------
    def overwrite(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table's rows and schema with ``df``; return a scan of the result.

        The rows go to a new version folder; once that write has committed,
        the catalog table is re-pointed at it, so a changed schema replaces
        the stored one and readers never see a half-written table.
        """
        version = f"{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        path = self.path(table) + "/" + version
        writer = df.write.mode("errorifexists").format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self.register(table)
        return self.spark.read.format(self.fmt).load(path)

    def replace_from_itself(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite a table with a result computed from that same table.

        The result lands in a new version while ``df`` still reads the
        current one, so no staging copy is needed and the switch is atomic.
        """
        return self.overwrite(df, table)

    def create_if_absent(self, df: DataFrame, table: str) -> DataFrame:
        """Write the table only when it has never been written; else keep it."""
        if not self.exists(table):
            return self.overwrite(df, table)
        self.register(table)
        return self.read(table)

    def empty_earlier_versions(self, table: str) -> int:
        """Write an empty table over every version but the current one; returns how many.

        Versions that a stopped write left without a commit are emptied too,
        so this is for namespaces with a single writer. None of them counts as
        a version afterwards. Readers of the current one are not disturbed.
        """
        current = self.current_path(table)
        fs, p = self._fs(self.path(table))
        folders = [f"{self.path(table)}/{st.getPath().getName()}" for st in fs.listStatus(p) if st.isDirectory()]
        earlier = [f for f in folders if f != current and f.rpartition("/")[2].startswith(VERSION_PREFIX)]
        empty = self.spark.createDataFrame([], self.read(table).schema)
        for folder in earlier:
            # Without its success marker a folder is no committed version.
            empty.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").format(self.fmt).save(folder)
        return len(earlier)

    def append(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append").format(self.fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.path(table))

    def overwrite_partitions(
        self, df: DataFrame, table: str, partition_by: list[str], cluster_by: list[str] | None = None, tasks: Sequence[int] = ()
    ) -> None:
        """Replace only the partitions ``df`` has rows for (dynamic partition overwrite).

        Re-running the same write leaves the table unchanged, which makes
        per-batch and per-export loads idempotent. With ``cluster_by`` the rows
        are first range-partitioned on (partition columns, cluster columns):
        each task then writes few partition folders, small partitions share a
        task and a large one is spread over several, instead of every task
        writing a file into every folder. ``tasks`` may hold their number.
        """
        if cluster_by is not None:
            df = df.repartitionByRange(*[*tasks, *partition_by, *cluster_by])
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .format(self.fmt)
            .partitionBy(*partition_by)
            .save(self.path(table))
        )

    # -- reads -----------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        """Scan the table's current rows."""
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {self.name(table)} has not been written")
        return self.spark.read.format(self.fmt).load(path)

    def read_or_none(self, table: str) -> DataFrame | None:
        return self.read(table) if self.exists(table) else None
