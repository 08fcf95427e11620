"""Corpus table loading, tokenizer path resolution and the holdout split."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.sources.parquet import table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `documents`, `labels`, `pages`, `conversations` or `embeddings`."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in `folder` (default: the `TOKENIZER_DIR` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def is_held_out() -> Column:
    """Return a predicate for the 20% test split, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
