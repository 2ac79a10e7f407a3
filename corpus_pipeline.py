"""Prepare a document table for language-model training, stage by stage.

Each stage reads what the one before wrote. The last returns the packed
sequences, all others return documents:

1. language: documents whose language cannot be told are dropped;
2. near duplicates: one document of each group of near copies stays;
3. decontamination: documents that hold benchmark items are dropped;
4. personal data: addresses, card and phone numbers are masked;
5. packing: documents are tokenised and packed into 2048-token sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_leaks, split_items
from tillroll.llm.language import train_on, with_language
from tillroll.llm.packing import pack_documents
from tillroll.llm.private_data import with_masked_text
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.tables import in_small_batches, read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _numbered(docs: DataFrame) -> DataFrame:
    """Documents with a number for each row, since document numbers can be null or repeated.

    The numbers are stored with the documents. They follow from how Spark
    splits the files, and that can change between two scans.
    """
    return stored(in_small_batches(docs).select(*COLUMNS, F.monotonically_increasing_id().alias("_row")), "numbered")


def identify_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents with a recognised language; a missing label is filled in."""
    found = with_language(docs.select(*COLUMNS), train_on(docs)).where("lang_accepted")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest number of each group of near copies."""
    rows = _numbered(docs)
    groups = stored(near_duplicates(rows, key="_row").join(rows.select("_row", "doc_id"), "_row"), "groups")
    kept = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "_row")).alias("kept"))
    copies = groups.select("_row").join(stored(kept.select("kept._row"), "kept"), "_row", "left_anti")
    return rows.join(stored(copies, "copies"), "_row", "left_anti").select(*COLUMNS)  # fewer rows than those that stay


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    rows = _numbered(docs)
    leaks = find_leaks(rows, split_items(read_table(spark, tables, "benchmark")), key="_row")
    return rows.join(stored(leaks.select("_row").distinct(), "leaks"), "_row", "left_anti").select(*COLUMNS)


def mask_private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask personal data; lengths follow the new texts."""
    return with_masked_text(docs.select(*COLUMNS)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of all documents with their places in the packed sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables``; each result is written and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
