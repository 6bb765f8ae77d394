"""Run the text operators with production settings on an export's `documents` and `pages`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from furlong.llm import bpe, quality_classifier, quality_rules, warc
from furlong.llm.jaccard_join import SimilarityConfig, cluster_near_duplicates
from furlong.llm.language_id import identify_languages, train_language_model
from furlong.llm.line_dedup import find_boilerplate, remove_lines
from furlong.llm.packing import split_into_pieces, pack_pieces
from furlong.llm.token_files import read_token_files, write_token_files
from furlong.llm.tokenizing import DocumentTokenizer, vocabulary_path
from furlong.runtime import scratch_path, temporary_rows
from furlong.sources.dataset import EXPORTED_AT, read_documents

SEQUENCE_TOKENS = 1024
END_ID = 2

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_FILE_VOCABULARY = "word_bpe_49k.json"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, vocabularies: str | None = None
) -> DataFrame:
    """Encode and decode documents, returning token counts and digests of the ids and bytes."""
    ranks = bpe.read_ranks(vocabulary_path(RANKS_FILE, vocabularies))
    encoded = bpe.encode(
        read_documents(spark, data_dir, "documents"), ranks, round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked `held_out` from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir, "documents")
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    docs = read_documents(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, SimilarityConfig(width=3, percent=90))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources, except from their original document."""
    docs = read_documents(spark, data_dir, "documents")
    return remove_lines(docs.select("doc_id", "text"), find_boilerplate(docs))


def packed_pieces(
    spark: SparkSession, data_dir: str, vocabularies: str | None = None
) -> DataFrame:
    """Assign each document piece a sequence and offset, with at most 1,024 tokens per sequence."""
    tokenizer = DocumentTokenizer(
        vocabulary_path(PACKING_VOCABULARY, vocabularies), END_ID
    )
    pieces = split_into_pieces(
        read_documents(spark, data_dir, "documents"), tokenizer, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def archived_pages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write pages as WARC archives, normalise them into `location`, and return record metadata."""
    location = location or scratch_path(spark, "archives")
    with temporary_rows(spark) as temp_dir:
        streams_path = f"{temp_dir}/streams"
        warc.write_archives(
            read_documents(spark, data_dir, "pages"), streams_path, EXPORTED_AT
        )
        report = warc.normalise_archives(spark, streams_path, location)
        if failure := report.filter("error IS NOT NULL").first():
            raise OSError(f"{failure.source} can't be read back: {failure.error}")
    records = warc.read_archives(spark, location).drop("payload", "url", "date")
    return warc.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and outlier rules."""
    docs = read_documents(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    flagged = quality_rules.flag_outliers(
        quality_rules.add_text_statistics(docs).drop("text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return flagged.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained only on heuristic labels."""
    docs = read_documents(spark, data_dir, "documents")
    model = quality_classifier.train_quality_model(docs)
    return quality_classifier.classify(docs, model).select("doc_id", "score", "kept")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    vocabularies: str | None = None,
) -> DataFrame:
    """Write token files to `location` and read them back, replacing `ids` with its checksum."""
    location = location or scratch_path(spark, "tokens")
    tokenizer = DocumentTokenizer(
        vocabulary_path(TOKEN_FILE_VOCABULARY, vocabularies), END_ID
    )
    write_token_files(read_documents(spark, data_dir, "documents"), tokenizer, location)
    return (
        read_token_files(spark, location)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
