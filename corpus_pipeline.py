"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder) and works on all rows that the
stage before it kept. Between stages the rows are written as Parquet and read
again. All stages but the last return the columns of ``documents``:

1. toxicity: documents that the classifier rejects go.
2. exact_duplicates: of equal texts, white space aside, one stays.
3. near_duplicates: of each group of texts that share at least 0.8 of their 5-word runs, the one with the smallest doc_id stays.
4. repeated_passages: passages of 50 words that an earlier document has are cut; a text left without words goes.
5. packing: the remaining texts are tokenised and given their places in sequences of 1024 tokens.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.llm import bpe, digest_index, jaccard, packing, passages, toxicity
from roadfeed.llm.tables import saved, sent_if_small


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    chain = toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet"), ["quality", "toxic"])
    return docs.where(toxicity.probabilities(chain)("text")[1] < toxicity.REJECTED_FROM)


def remove_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return digest_index.without_copies(docs, digest_index.new_index(docs), batch="first")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    groups = jaccard.near_duplicates(docs)
    others = saved(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-duplicates")
    return docs.join(sent_if_small(others), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    cut = passages.without_repeated_passages(docs).where("cut.n_removed = 0 OR cut.n_removed < cut.n_words")
    row = F.col("row").withField("text", F.col("cut.text")).withField("n_chars", F.length("cut.text").cast("long"))
    return cut.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    pieces = packing.token_pieces(docs, bpe.vocabulary_file("byte_bpe_50k.json"))
    return packing.packed(pieces.select("doc_id", "piece", "start", "length"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_duplicates", remove_copies),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


#: Rows that Python workers get at a time. Documents are long, and batches of them take memory on both sides.
BATCH = ("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The result of the last stage for the documents of a tables folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = spark.conf.get(BATCH[0])
    spark.conf.set(*BATCH)
    try:
        for name, stage in STAGES:
            docs = saved(stage(spark, docs, tables), name)
    finally:
        spark.conf.set(BATCH[0], before)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
