"""Queries that run each corpus operator with production settings on a full table read from a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tallyloom.llm.embeddings import find_near_duplicate_vectors
from tallyloom.llm.frames import text_bytes
from tallyloom.llm.licenses import scan_licenses
from tallyloom.llm.lines import remove_boilerplate_lines
from tallyloom.llm.minhash import MinHash, cluster_near_duplicates
from tallyloom.llm.mixing import mix_sources
from tallyloom.llm.pieces import encode_pieces
from tallyloom.llm.pii import (
    BASE_KINDS,
    load_builtin_examples,
    detect_pii,
    build_masking_edits,
    train_tagger,
)
from tallyloom.llm.quality import evaluate_quality
from tallyloom.llm.repeats import remove_repeats
from tallyloom.llm.token_counts import apply_edits, count_tokens
from tallyloom.storage import materialize


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using MinHash over four-word shingles."""
    return cluster_near_duplicates(
        read_documents(spark, folder), MinHash(shingle_words=4)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics on duplicate 400-byte substrings and a digest of the remaining bytes.

    `n_repeated_words` counts the words in repeated passages of at least 50 words, regardless of byte
    length. `has_repeats` indicates whether the document contains either kind of repeat.
    """
    n_bytes = length(text_bytes()).cast("long")
    n_repeated_words = aggregate(
        "repeated_words",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeats(read_documents(spark, folder), min_words=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        n_repeated_words.alias("n_repeated_words"),
        (size("removed") + size("repeated_words") > 0).alias("has_repeats"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences mentioned in each document."""
    label_cols = [
        array_join(name, ",").alias(name) for name in ("base_labels", "labels")
    ]
    scanned = scan_licenses(read_documents(spark, folder))
    return scanned.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", *label_cols, "score"
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster at a cosine similarity threshold of 0.95."""
    return find_near_duplicate_vectors(
        spark.read.parquet(f"{folder}/embeddings.parquet")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and quality filter result."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    n_removed_lines = size("removed_lines").cast("long").alias("n_removed_lines")
    evaluated = evaluate_quality(read_documents(spark, folder))
    return evaluated.select(
        "doc_id", *stat_cols, "base_failed", "kept", n_removed_lines, "lost_share"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a shuffled mix the size of the corpus, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, folder))


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether they decode to the original text."""
    encoded = encode_pieces(read_documents(spark, folder), verify=True)
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "round_trip",
    )


def masked_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens before and after masking emails, IP addresses, card and phone numbers."""
    docs = detect_pii(read_documents(spark, folder), None).withColumn(
        "edits", build_masking_edits()
    )
    n_edits = size("edits").cast("long")
    # Token trees are materialized for all documents, but the text is only needed for those with edits.
    text = when(n_edits > 0, col("text")).alias("text")
    pre_edit_cols = col("n_tokens").alias("before"), n_edits.alias("n_edits")
    token_index = materialize(
        count_tokens(docs).select("doc_id", text, "token_tree", "edits", *pre_edit_cols)
    )
    count_cols = col("before").alias("n_tokens"), col("n_tokens").alias(
        "n_tokens_masked"
    )
    return apply_edits(token_index).select(
        "doc_id", *count_cols, "n_edits", "n_reencoded"
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    return remove_boilerplate_lines(read_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, formatted as `kind:start:end`."""

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter("base_spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = detect_pii(
        read_documents(spark, folder), train_tagger(load_builtin_examples(spark))
    )
    base_digest = sha2(format_spans("base_spans"), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_base_spans, BASE_KINDS),
        base_digest,
        format_spans("spans").alias("spans"),
    )
