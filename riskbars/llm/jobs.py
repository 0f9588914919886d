"""The corpus operators applied to the tables of a lake folder.

Each job takes ``(spark, root)`` and returns one row per document (or per query and
neighbour) of the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbars.llm import (bpe, conversation_tree, exact_dedup, language, mixing, neighbours, quality, secret_scan, sharding, shingle_join,
                          simhash, toxicity)
from riskbars.llm.examples import labelled_examples

VOCABULARY = "byte_bpe_50k.json"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold whose labels are kept from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with its nearest labelled examples as evidence."""
    docs, withheld = read(spark, root, "documents"), held_out(3, 1)
    examples = toxicity.fit(labelled_examples(docs, read(spark, root, "labels").filter(~withheld), "toxic"))
    scored = docs.select("doc_id", withheld.alias("held_out"), toxicity.score("text", examples).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
                         "found.evidence")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read(spark, root, "documents"), shingle_words=4, distance=4)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = neighbours.usable(read(spark, root, "embeddings"))
    return neighbours.nearest(vectors, F.col("id") % 20 == 0, k=20)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document."""
    docs, withheld = read(spark, root, "documents"), held_out(5, 0)
    model = quality.fit(labelled_examples(docs, read(spark, root, "labels").filter(~withheld), "quality"))
    scored = docs.select("doc_id", withheld.alias("held_out"), quality.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's target."""
    placed, slices = mixing.draw_slices(read(spark, root, "documents"))
    taken = slices.groupBy("source_no", "start").agg(F.sum("words").alias("taken"))
    known = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0)
    return placed.join(taken, ["source_no", "start"], "left").select(
        "doc_id", "size", "source_size", "target", known.cast("bigint").alias("taken"))


def token_digests(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and of the text they decode to."""
    codec = bpe.read_codec(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return read(spark, root, "documents").select("doc_id", bpe.digest("text", codec).alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs, withheld = read(spark, root, "documents"), held_out(3, 1)
    profiles = language.fit_profiles(docs.filter(~withheld))
    found = docs.select("doc_id", withheld.alias("held_out"), language.identify("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in 24 shards that hold the same mixture of sources."""
    rows = read(spark, root, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(rows, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    scanned = read(spark, root, "documents").select("doc_id", secret_scan.scan("text").alias("found"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s.kind != "literal")
    return scanned.select("doc_id", count("assign"), count("access"), count("hex"),
                          F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of equal texts of every document, and whether it is the one that stays."""
    return exact_dedup.exact_groups(read(spark, root, "documents"))


def conversation_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the prefix tree of ``turns``, each with a digest of the conversations that end there."""
    nodes, ends = conversation_tree.prefix_tree(turns, conversations)
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return nodes.join(conversation_tree.member_digests(ends), "ends", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_words").alias("saved_tokens"),
        F.coalesce("ids_sha256", nobody).alias("ends_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct three-word shingles of every document, and its component by Jaccard similarity of 0.9 or more."""
    return shingle_join.similar_documents(read(spark, root, "documents"), shingle_words=3, percent=90)
