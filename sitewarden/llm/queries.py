"""Entry points for the corpus jobs. Each takes a SparkSession and the input table directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.llm import (
    chat,
    fingerprints,
    licenses,
    neighbours,
    packing,
    simhash,
    warc,
)
from sitewarden.llm.pii import train_personal_data_model
from sitewarden.llm.sentence_pieces import SentencePieceTokenizer
from sitewarden.llm.tables import (
    BYTE_BPE_FILE,
    SENTENCE_PIECE_FILE,
    is_held_out,
    read_corpus_table,
    resolve_tokenizer_path,
)
from sitewarden.llm.toxicity import MAX_EXAMPLES, THRESHOLD, train_toxicity
from sitewarden.operators.frames import alias_columns
from sitewarden.sources.workspace import output_folder

DEFAULT_CAPTURE_DATE = date(2026, 6, 30)


def archive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capture_date: date = DEFAULT_CAPTURE_DATE,
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and index their records."""
    archive_dir = output_folder(spark, "archive_pages", data_dir, output_dir)
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, capture_date
    )
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and flag whether its text round-trips."""
    tokenizer = SentencePieceTokenizer(
        spark, resolve_tokenizer_path(SENTENCE_PIECE_FILE, tokenizer_dir)
    )
    documents = read_corpus_table(spark, data_dir, "documents")
    encoded_df = documents.select(
        "doc_id", tokenizer.encode_verified("text").alias("encoded")
    )
    n_tokens = F.size("encoded.ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "encoded.ids", n_tokens, "encoded.round_trips")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a paragraph-based fingerprint for each document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return documents.select(
        "doc_id", fingerprints.fingerprint("text").alias("fingerprint")
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a SHA-256 digest of those marked certain."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_certain_spans(spans: Column, pii_type: str) -> Column:
        return F.size(
            F.filter(spans, lambda s: s["is_certain"] & (s["kind"] == pii_type))
        ).cast("long")

    def build_report(spans: Column) -> Column:
        counts = {
            f"n_{pii_type}": count_certain_spans(spans, pii_type)
            for pii_type in ("email", "ip", "card", "phone")
        }
        digest = F.sha2(
            serialize_spans(F.filter(spans, lambda s: s["is_certain"])), 256
        )
        return F.struct(
            *alias_columns(
                {**counts, "base_sha256": digest, "spans": serialize_spans(spans)}
            )
        )

    documents = read_corpus_table(spark, data_dir, "documents")
    spans = train_personal_data_model(documents).spans("text")
    return documents.select(
        "doc_id", F.inline(F.transform(F.array(spans), build_report))
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Train a toxicity model, excluding held-out labels, and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    model = train_toxicity(documents, train_labels, max_examples=max_examples)
    scored_df = documents.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    sequence_tokens: int = packing.SEQUENCE_TOKENS,
) -> DataFrame:
    """Pack the documents into training sequences, keeping similar documents adjacent."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    return packing.pack_documents(documents, tokenizer_path, sequence_tokens)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents and return each document chunk's position in the packed sequences."""
    return packing.build_piece_index(pack_sequences(spark, data_dir, tokenizer_dir))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as training text, with a loss mask selecting the assistant's content."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def scan_licenses(
    spark: SparkSession, data_dir: str, catalog_dir: str | None = None
) -> DataFrame:
    """Detect each document's licences using the built-in catalog and any texts in `catalog_dir`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    if catalog_dir is None:
        return licenses.scan_licenses(documents)
    catalog = licenses.built_in_catalog(spark).union(
        licenses.read_catalog(spark, catalog_dir)
    )
    return licenses.scan_licenses(documents, catalog)


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    radius: int = simhash.RADIUS,
) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(documents, shingle_words, radius)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Index all embeddings and run a k-NN query for each id divisible by `query_every`."""
    return neighbours.search(*_build_index_and_queries(spark, data_dir, query_every), k)


def neighbour_recall(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Measure the recall@k of `nearest_neighbours` against exact search."""
    index, queries = _build_index_and_queries(spark, data_dir, query_every)
    return neighbours.recall(
        neighbours.search(index, queries, k), neighbours.exact_search(index, queries, k)
    )


def _build_index_and_queries(
    spark: SparkSession, data_dir: str, query_every: int
) -> tuple[DataFrame, ...]:
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.build_index(embeddings), embeddings.where(
        F.col("vec_id") % query_every == 0
    )
