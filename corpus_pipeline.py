"""Pipeline that turns raw documents into a shuffled, tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages
except the last preserve the input columns and keep `n_chars` in sync with the text. Handling of nulls, empty
texts, ties and duplicate rows is defined by each stage's operator. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from tallyloom.llm.frames import apply_isolated
from tallyloom.llm.lines import remove_boilerplate_lines
from tallyloom.llm.minhash import drop_near_duplicates
from tallyloom.llm.mixing import mix_sources, shuffle_by_hash
from tallyloom.llm.pieces import encode_pieces
from tallyloom.llm.quality import evaluate_quality
from tallyloom.llm.queries import read_documents
from tallyloom.storage import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, with cleaned text. Null and empty texts are dropped."""

    def filter_and_clean(df: DataFrame) -> DataFrame:
        return evaluate_quality(df).filter("kept").withColumn("text", col("clean_text"))

    return _with_char_count(apply_isolated(docs, filter_and_clean, "text"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in many sources.

    A document made up entirely of such lines is a duplicate. It is left intact so the next stage retains one copy.
    """
    strip_boilerplate = partial(remove_boilerplate_lines, spare_copies=True)
    return _with_char_count(
        apply_isolated(docs, strip_boilerplate, "doc_id", "text", "source")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle and upsample documents, weighting each source by the square root of its size. Ids can repeat."""
    return apply_isolated(docs, mix_sources, "doc_id", "text", "source")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `n_tokens` and `token_ids` for every row of the mix.

    Oversized documents are encoded separately, so the rows are reshuffled by a hash of their original position.
    """
    indexed_df = docs.select(
        "doc_id", "source", "text", monotonically_increasing_id().alias("place")
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    encoded_df = encode_pieces(indexed_df).select(
        "doc_id", "source", n_tokens, "token_ids", "place"
    )
    return shuffle_by_hash(encoded_df, xxhash64("place")).drop("place")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
