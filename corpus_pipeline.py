"""A text corpus from raw documents to token ids, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes what a stage
returns to the shared folder and hands it to the next.  All but the last return the columns
of the documents table: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbars.llm import bpe, exact_dedup, language, mixing, simhash
from riskbars.llm.jobs import VOCABULARY, held_out, read
from riskbars.session import run_folder

#: How many whole texts a Python task receives at a time.
TEXTS_AT_ONCE = 1_000


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches from now on in this session.

    A batch is held several times over, by Spark and by Python, and long texts would fill an executor's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents in a recognised language, and name the language where it was missing.

    When no document names a language, none can be recognised, and all texts with letters are kept.
    """
    small_batches(spark)
    profiles = language.fit_profiles(docs.filter(~held_out(3, 1)))
    found = docs.select(F.struct(*docs.columns).alias("row"), language.identify("text", profiles).alias("found"))
    recognised = F.col("found.lang_pred") != language.UNDETERMINED
    known = found.filter(recognised if profiles.languages else F.col("row.text").rlike(r"\p{L}"))
    lang = F.coalesce("row.lang", "found.lang_pred").alias("lang")
    return known.select(*[lang if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    small_batches(spark)
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    small_batches(spark)
    found = simhash.near_duplicates(docs, shingle_words=4, distance=4)
    return docs.join(found.filter("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mix the sources to their target weights; each part of a document that is taken becomes a row."""
    small_batches(spark)
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text."""
    small_batches(spark)
    codec = bpe.read_codec(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return docs.select("doc_id", "source", "lang", bpe.encode("text", codec).alias("ids"))


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_copies", drop_exact_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix_sources", mix_sources),
    ("encode_tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; what each keeps is stored as Parquet."""
    folder, docs = run_folder(spark, "corpus"), read(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
