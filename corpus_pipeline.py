"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near duplicates, redact PII and pack the remaining text.
Each stage takes a Spark session, the previous stage's output and the corpus table directory. All
stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitewarden.llm.packing import pack_documents, build_piece_index
from sitewarden.llm.pii import train_personal_data_model
from sitewarden.llm.simhash import drop_near_duplicates
from sitewarden.llm.tables import (
    BYTE_BPE_FILE,
    is_held_out,
    read_corpus_table,
    resolve_tokenizer_path,
)
from sitewarden.llm.toxicity import train_toxicity
from sitewarden.sources.workspace import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled data in `sf_dir`."""
    labels = read_corpus_table(spark, sf_dir, "labels").where(~is_held_out())
    return train_toxicity(
        read_corpus_table(spark, sf_dir, "documents"), labels
    ).drop_toxic(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by SimHash similarity, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders in every document and update `n_chars`."""
    return train_personal_data_model(docs).redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece's document, position and token ids."""
    return build_piece_index(
        pack_documents(docs, resolve_tokenizer_path(BYTE_BPE_FILE)), with_ids=True
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_copy),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in the workspace."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
