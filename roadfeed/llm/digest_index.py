"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch is reduced
to one row per distinct text before anything is shuffled by digest, so copies
never pile up; a sort-merge anti-join finds the digests the index lacks, and
those are appended. The index side of the joins is read bucket by bucket
without a shuffle.

Texts are equal when they are identical after deleting ASCII white space; a
null text counts as empty. Of equal texts in a batch, the one with the most
code points stays, then the smallest id (null ids last), then one row of
repeated rows. A text that an earlier batch added keeps its earlier row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadfeed.llm.tables import saved
from roadfeed.session import new_run_dir

WHITE_SPACE = r"[ \t-\r]+"


def text_digest(text: str | Column) -> Column:
    """SHA-256 of the text without white space, in lower-case hexadecimal digits."""
    value = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(value, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


class DigestIndex:
    """The digests of all texts added so far, with the id of the row that stays for each.

    ``path`` must be on storage that all executors reach. An index keeps the
    number of buckets it was made with: open it again with the same number.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int, id_type: str = "bigint"):
        self.spark, self.buckets = spark, buckets
        self.table = "digest_index_" + hashlib.md5(path.encode()).hexdigest()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id {id_type}, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, batch: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Append the batch's new texts and return a decision per row.

        Columns: doc_id, digest, keep_id (the row that stays for this text),
        group_size (rows of the batch with this text) and kept. Adding a batch
        again, under the same name, gives the same decisions; rows that come to it
        later are judged like those of any other batch.
        """
        keyed = saved(
            docs.select(
                F.col(doc_id).alias("doc_id"),
                text_digest(text).alias("digest"),
                F.coalesce(F.length(text), F.lit(0)).alias("n_chars"),
                F.monotonically_increasing_id().alias("row"),
            ),
            "digests",
        )
        rank = F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")
        groups = saved(
            keyed.groupBy("digest").agg(F.min_by(F.struct("doc_id", "row"), rank).alias("first"), F.count("*").alias("group_size")),
            "texts",
        )
        new = groups.join(self.rows().hint("merge"), "digest", "left_anti")
        new.select("digest", F.col("first.doc_id").alias("keep_id"), F.lit(batch).alias("batch")).repartition(
            self.buckets, "digest"
        ).write.insertInto(self.table)
        resolved = saved(groups.join(self.rows().hint("merge"), "digest"), "kept-texts")
        return keyed.join(resolved, "digest").select(
            "doc_id",
            "digest",
            "keep_id",
            "group_size",
            ((F.col("batch") == batch) & F.col("keep_id").eqNullSafe(F.col("doc_id")) & (F.col("row") == F.col("first.row"))).alias("kept"),
        )


def new_index(docs: DataFrame, doc_id: str = "doc_id") -> DigestIndex:
    """An empty index in the shared folder, with a bucket per shuffle partition."""
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return DigestIndex(spark, f"{new_run_dir(spark, 'digest-index')}/digests", buckets, docs.schema[doc_id].dataType.simpleString())


def without_copies(docs: DataFrame, index: DigestIndex, batch: str) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text is new to the index: one row per text."""
    kept = index.add(docs, batch).filter("kept").select(F.struct("digest", F.col("doc_id").alias("id")).alias("key"))
    rows = docs.select(F.struct("*").alias("row"), F.struct(text_digest("text").alias("digest"), F.col("doc_id").alias("id")).alias("key"))
    found = rows.join(kept, "key")
    # Rows that repeat an id and its text are neighbours after the join, so the texts move once.
    one = Window.partitionBy("key").orderBy("key")
    return found.withColumn("copy", F.row_number().over(one)).filter("copy = 1").select("row.*")
