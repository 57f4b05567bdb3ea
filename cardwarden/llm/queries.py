"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm import stages
from cardwarden.llm.chat import format_conversations
from cardwarden.llm.corpus import BENCHMARK, CONVERSATIONS, DOCUMENTS, is_held_out
from cardwarden.llm.decontamination import flag_contaminated
from cardwarden.llm.encoding import resolve_tokenizer_path
from cardwarden.llm.language import identify_languages, train_language_model
from cardwarden.llm.line_quality import evaluate_document_quality
from cardwarden.llm.sharding import assign_hilbert_shards
from cardwarden.llm.simhash import find_near_duplicate_groups
from cardwarden.llm.token_counts import count_tokens, read_pieces
from cardwarden.llm.token_files import read_token_files, write_token_files
from cardwarden.llm.toxicity import score_toxicity
from cardwarden.runtime import new_work_folder_path

BYTE_VOCABULARY = "byte_bpe_50k.json"


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count greedy WordPiece tokens per document, to budget a training mix without full tokenization."""
    return count_tokens(
        DOCUMENTS.read(spark, data_dir),
        read_pieces(resolve_tokenizer_path(BYTE_VOCABULARY)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a lexicon learned from the training split's labels."""
    scored = score_toxicity(
        DOCUMENTS.read(spark, data_dir), stages.learn_corpus_lexicon(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible, returning one row per piece."""
    return stages.pack_documents(spark, DOCUMENTS.read(spark, data_dir), data_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, using models fitted on the training split."""
    docs = DOCUMENTS.read(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()))
    )
    languages = F.array_join(F.map_keys("shares"), ",").alias("languages")
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", languages
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training texts with loss masks, within the token budget."""
    return format_conversations(CONVERSATIONS.read(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item."""
    return flag_contaminated(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as flat token files, then read back each document's offset, token count and checksum."""
    folder = new_work_folder_path(spark, "token_files")
    write_token_files(
        DOCUMENTS.read(spark, data_dir),
        folder,
        resolve_tokenizer_path(BYTE_VOCABULARY),
        end_id=0,
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(DOCUMENTS.read(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document quality metrics and check that enough text remains without the source's boilerplate."""
    return evaluate_document_quality(DOCUMENTS.read(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with balanced row counts, clustered by language, source and size."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text).cast("long") + 1).alias("size")
    checksum = F.crc32(text).alias("text_crc32")
    metadata = DOCUMENTS.read(spark, data_dir).select(
        "doc_id", "lang", "source", size, checksum
    )
    return assign_hilbert_shards(
        metadata, ["lang", "source", "size"], n_shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )
