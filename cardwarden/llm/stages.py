"""Pipeline stages that wrap the operators with production settings: ``stage(spark, docs, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, is_held_out
from cardwarden.llm.decontamination import drop_contaminated
from cardwarden.llm.encoding import resolve_tokenizer_path
from cardwarden.llm.lexicon_learning import learn_lexicon
from cardwarden.llm.line_quality import drop_boilerplate
from cardwarden.llm.packing import split_into_pieces, pack_pieces
from cardwarden.llm.simhash import drop_near_duplicates
from cardwarden.llm.toxicity import Lexicon, drop_toxic

SEQUENCE_TOKENS = 4096
PACKING_VOCABULARY = "word_bpe_49k.json"


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labeled documents in ``data_dir``, excluding the held-out split."""
    return learn_lexicon(
        DOCUMENTS.read(spark, data_dir),
        LABELS.read(spark, data_dir).filter(~is_held_out()),
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold, including null and empty texts."""
    return drop_toxic(docs, learn_corpus_lexicon(spark, data_dir))


def apply_quality_rules(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop null, empty, short, repetitive and boilerplate-heavy texts, and strip boilerplate lines from the rest."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per SimHash group. Null and empty texts share a group, as do duplicate rows."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item from ``data_dir``; null and empty texts are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, data_dir))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each piece's sequence id, offset and token checksum. A null text yields only the end token."""
    pieces = split_into_pieces(
        docs, resolve_tokenizer_path(PACKING_VOCABULARY), SEQUENCE_TOKENS, end_id=1
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
