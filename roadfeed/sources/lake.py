"""Writing and reading the lake: dated snapshots, clustered tables and the
versioned zone cache.

Writes never replace a path that a running read depends on: dated snapshots
replace only the dates they carry, and the zone cache grows by new version
folders that become visible once the manifest names them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_snapshots(df: DataFrame, path: str, date_col: str = "snapshot_date") -> None:
    """Write rows partitioned by date; dates present in ``df`` are replaced,
    every other date already in ``path`` stays.

    Rows are first shuffled by date with the rebalance hint, so each task
    writes few dates while adaptive execution still splits a busy date over
    several tasks.
    """
    write_dates(df.hint("rebalance", date_col), path, date_col)


def write_dates(df: DataFrame, path: str, date_col: str = "snapshot_date") -> None:
    """``write_snapshots`` without a shuffle, for rows read from snapshots and
    not shuffled since: their tasks hold few dates each as it is."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def empty_snapshots(df: DataFrame, path: str, dates: list, date_col: str = "snapshot_date") -> None:
    """Leave ``dates`` without rows in the snapshots at ``path``. A write
    replaces only dates that it has rows for, so a date that lost all of its
    rows is replaced here, by an empty file with the columns of ``df``."""
    for date in dates:
        value = "__HIVE_DEFAULT_PARTITION__" if date is None else date.isoformat()
        rows = df.sparkSession.createDataFrame([], df.drop(date_col).schema)
        rows.write.mode("overwrite").parquet(f"{path}/{date_col}={value}")


def replace_dates(df: DataFrame, path: str, dates: list, date_col: str = "snapshot_date") -> None:
    """Replace the rows of ``dates`` by those of ``df``, which may have none for some.

    The write itself counts the rows of each date, so ``df`` is computed once.
    """
    counts = Observation()
    per_date = [F.count_if(F.col(date_col).eqNullSafe(F.lit(date))).alias(str(i)) for i, date in enumerate(dates)]
    write_snapshots(df.observe(counts, *per_date), path, date_col)
    empty_snapshots(df, path, [date for i, date in enumerate(dates) if not counts.get.get(str(i))], date_col)


def write_clustered(df: DataFrame, path: str, partition_by: str, sort_by: list[str]) -> None:
    """Replace the table at ``path``: one folder per ``partition_by`` value,
    rows sorted by ``sort_by`` inside each file so Parquet statistics skip
    row groups.

    The rebalance hint shuffles rows by ``partition_by`` and lets adaptive
    execution split a busy day over several tasks and merge quiet ones,
    without the sampling pass a range partitioning would run over the input.
    """
    (
        df.hint("rebalance", partition_by)
        .sortWithinPartitions(partition_by, *sort_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_by)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` whole."""
    df.write.mode("overwrite").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by this module, with its columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _missing(err: Exception) -> bool:
    return getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err)


def read_snapshots(
    spark: SparkSession, path: str, schema: T.StructType, missing_ok: bool = False
) -> DataFrame:
    """Dated snapshots written by ``write_snapshots``. With ``missing_ok``, a
    path that does not exist yet reads as an empty table (a first run), while
    any other failure still raises."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException as err:
        if missing_ok and _missing(err):
            return spark.createDataFrame([], schema)
        raise


MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("starts_at", T.LongType()),
])


class VersionedTable:
    """A table kept as numbered version folders ``v=00000001`` under a root.

    Each version holds the rows one refresh added. After a version's rows are
    written, one line naming it is appended to the ``_manifest`` table;
    readers take only versions named there, so they see the table before or
    after a refresh, never half of one, and a refresh never rewrites a folder
    anyone reads. ``compact`` folds every version into one new version and
    records that reads start there, so a long-lived table stays a few
    folders. One writer at a time is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.manifest = f"{self.root}/_manifest"
        self._entries: list[tuple[int, int | None]] | None = None

    def _manifest(self) -> list[tuple[int, int | None]]:
        """(version, starts_at) of every commit; read once, then kept up to
        date by this writer's own commits."""
        if self._entries is None:
            try:
                rows = self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest).collect()
                self._entries = [(r["version"], r["starts_at"]) for r in rows]
            except AnalysisException as err:
                if not _missing(err):
                    raise
                self._entries = []
        return self._entries

    def committed_versions(self) -> list[int]:
        """Committed versions a reader needs: those from the latest
        compaction on."""
        entries = self._manifest()
        start = max([starts or 0 for _, starts in entries], default=0)
        return sorted({version for version, _ in entries if version >= start})

    def _next_version(self) -> int:
        return max([version for version, _ in self._manifest()], default=0) + 1

    def _commit(self, version: int, starts_at: int | None) -> None:
        self.spark.createDataFrame([(version, starts_at)], MANIFEST_SCHEMA).coalesce(1).write.mode(
            "append"
        ).json(self.manifest)
        self._manifest().append((version, starts_at))

    def read(self) -> DataFrame:
        """Every committed version together; columns added by later versions
        are null in earlier ones. A missing table reads as empty."""
        versions = self.committed_versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.root}/v={v:08d}" for v in versions]
        df = self.spark.read.option("mergeSchema", "true").parquet(*paths)
        base = self.schema.fieldNames()
        extra = [c for c in df.columns if c not in base]
        for f in self.schema.fields:
            if f.name not in df.columns:
                df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
        return df.select(*base, *extra)

    def append_version(self, rows: DataFrame) -> int:
        """Write ``rows`` as the next version, then commit it in the manifest;
        return its number."""
        nxt = self._next_version()
        rows.write.mode("overwrite").parquet(f"{self.root}/v={nxt:08d}")
        self._commit(nxt, None)
        return nxt

    def compact(self) -> int | None:
        """Rewrite every committed row as one new version and start reads
        there; the older folders stay for readers already using them."""
        if len(self.committed_versions()) <= 1:
            return None
        nxt = self._next_version()
        self.read().write.mode("overwrite").parquet(f"{self.root}/v={nxt:08d}")
        self._commit(nxt, nxt)
        return nxt
