"""The text operators applied to whole tables: each function takes (spark, tables folder)."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadfeed.llm import (
    bpe,
    chat,
    digest_index,
    jaccard,
    licenses,
    negatives,
    packing,
    passages,
    periodic,
    quality,
    repeats,
    secret_scan,
    toxicity,
)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def quality_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its counts, whether it breaks a base rule, and whether it is kept."""
    judged = quality.judge(documents(spark, tables).select("doc_id", "text"))
    base = F.array(*[F.lit(rule.name) for rule in quality.BASE_RULES])
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(
        "doc_id",
        *[f"quality.{name}" for name in counts],
        F.arrays_overlap("failed_rules", base).alias("base_failed"),
        (F.size("failed_rules") == 0).alias("kept"),
        "failed_rules",
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the row that stays for its text, the number of equal texts, and whether it is kept."""
    docs = documents(spark, tables).select("doc_id", "text")
    decided = digest_index.new_index(docs).add(docs, batch="first")
    return decided.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def ngram_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its number of 3-word shingles and its group of texts at least 0.9 alike."""
    return jaccard.near_duplicates(documents(spark, tables), words=3, similarity=Fraction(9, 10))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, those removed as part of an earlier document's passage, and a digest of the rest."""
    docs = documents(spark, tables).select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("cut.text", F.lit("")), r"[ \t-\r]+", " "))
    return passages.without_repeated_passages(docs).select(
        "row.doc_id", "cut.n_words", "cut.n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256")
    )


def word_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many word-vocabulary tokens it has, and digests of the ids and of the text decoded from them."""
    vocabulary = bpe.vocabulary_file("word_bpe_49k.json")
    encoded = documents(spark, tables).select("doc_id", bpe.encode(vocabulary)("text").alias("ids"))
    decoded = encoded.withColumn("decoded", bpe.decode(vocabulary)("ids"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Per piece of a tokenised document: its length, a checksum of its ids, and its place in a training sequence."""
    pieces = packing.token_pieces(documents(spark, tables), bpe.vocabulary_file("byte_bpe_50k.json"))
    return packing.packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: digests of the turns and of the learnt text, both read back from its training text."""
    said = chat.read_back(F.col("formatted"))
    learnt = F.transform("learnt", lambda span: chat.unescaped(F.substring("formatted", span["start"].cast("int") + 1, span["length"].cast("int"))))
    read = chat.formatted(turns).select("conv_id", said.alias("said"), F.array_join(learnt, "").alias("learnt"), "formatted")
    lines = F.array_join(F.transform("said", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: the chain's probabilities, whether the text is toxic, and whether it is kept."""
    docs = documents(spark, tables).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    chain = toxicity.train(docs, labels, ["quality", "toxic"])
    scored = docs.select("doc_id", toxicity.probabilities(chain)("text").alias("likely"))
    return scored.select(
        "doc_id",
        (F.col("likely")[1] >= toxicity.REJECTED_FROM).alias("toxic"),
        (F.col("likely")[1] < toxicity.REJECTED_FROM).alias("kept"),
        F.col("likely")[1].alias("toxic_probability"),
        F.col("likely")[0].alias("quality_probability"),
    )


def license_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: where license phrases stand, and the labels of all licenses it names."""
    found = licenses.scan(documents(spark, tables))
    starts, base = F.transform("places", lambda place: place["word"]), F.transform("places", lambda place: place["label"])
    labels = lambda names: F.array_join(F.sort_array(F.array_distinct(names)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.concat(base, F.col("notices"))).alias("labels"),
        F.col("containment").alias("score"),
    )


def repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its bytes, those removed as part of an earlier document's 50 bytes, and a digest of the rest."""
    docs = documents(spark, tables).select("doc_id", "text")
    return repeats.without_repeats(docs).select(
        "row.doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.text", 256).alias("kept_sha256")
    )


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Three hard negatives for each of the five nearest positives of every fiftieth vector.

    Components are taken as whole 256ths, so scores are exact.
    """
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(finite).select(F.col("vec_id").alias("id"), "label", vector.alias("vector"))
    return negatives.hard_negatives(rows, F.col("id") % 50 == 0)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the one repeated most often, and digests of all runs and of the text without repetitions."""
    found = docs.select("doc_id", periodic.collapsed()("text").alias("found")).select("doc_id", "found.*")
    repeated = F.transform("runs", lambda run: F.struct((run["length"] / run["period"]).alias("times"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"), run.alias("run")))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    top = found.withColumn("top", F.array_max(repeated)["run"])
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
        "n_words",
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many secrets of each pattern it has, and where all secrets stand."""
    found = documents(spark, tables).select("doc_id", secret_scan.secrets()("text").alias("spans"))
    of = lambda *kinds: F.filter("spans", lambda span: span["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.PATTERNS],
        F.sha2(joined(of(*secret_scan.PATTERNS)).cast("binary"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )
