"""Five-stage pipeline that turns a documents table into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the export directory. All but
the last return the `documents` schema. Handling of nulls, duplicate rows and empty input is
documented by each stage's operator. Extra columns are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from furlong.llm.jaccard_join import drop_near_duplicates
from furlong.llm.line_dedup import find_boilerplate, remove_lines
from furlong.llm.packing import split_into_pieces, pack_pieces
from furlong.llm.quality_classifier import drop_low_quality, train_quality_model
from furlong.llm.quality_rules import drop_outliers
from furlong.llm.queries import END_ID, PACKING_VOCABULARY, SEQUENCE_TOKENS
from furlong.llm.tokenizing import DocumentTokenizer, vocabulary_path
from furlong.llm.words import WORD_PATTERN
from furlong.runtime import (
    PARQUET_OPTIONS,
    scratch_path,
    ensure_min_partitions,
    temporary_rows,
)
from furlong.sources.dataset import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive documents, and outliers within their language and source."""
    return drop_outliers(_prepare_documents(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on the input using heuristic labels, then drop low-quality documents."""
    docs = _prepare_documents(docs)
    return drop_low_quality(docs, train_quality_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines common to many sources, and drop documents that contained only those lines.

    A text duplicated across many sources is kept in the first document that contains it.
    """
    docs = _prepare_documents(docs)
    cleaned = remove_lines(docs, find_boilerplate(docs))
    cleaned = cleaned.filter((col("n_removed") == 0) | col("text").rlike(WORD_PATTERN))
    return cleaned.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_duplicates(_prepare_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token `ids`, checksum and position."""
    tokenizer = DocumentTokenizer(vocabulary_path(PACKING_VOCABULARY), END_ID)
    pieces = split_into_pieces(_prepare_documents(docs), tokenizer, SEQUENCE_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the export's `documents`, writing each result to shared scratch storage.

    A stage's temporary tables are removed as soon as its result is written, or when it fails.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, apply_stage in STAGES:
        output_path = scratch_path(spark, stage_name)
        with temporary_rows(spark):
            result = apply_stage(spark, docs, sf_dir)
            result.write.options(**PARQUET_OPTIONS).parquet(output_path)
        docs = spark.read.schema(result.schema).parquet(output_path)
    return docs


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return ensure_min_partitions(docs.select(DOCUMENT_COLUMNS))
