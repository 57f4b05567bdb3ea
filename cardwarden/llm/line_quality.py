"""Document quality rules and removal of boilerplate, i.e. lines shared by many documents from the same host.

A document is rejected if its original text is too short or too repetitive, or if it is mostly boilerplate.
Aggregations and joins use line hashes only; texts are shuffled only when they are cleaned.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cardwarden.llm.batches import (
    sizes_to_offsets,
    apply_text_kernel,
    split_on_whitespace,
)
from cardwarden.llm.corpus import nest_columns, document_key, sanitized_text
from cardwarden.operators.relational import skew_join
from cardwarden.runtime import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_PROFILE_DDL = (
    ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
    + ", lines array<struct<hash long, n_words long>>"
)
_NUMBER_PATTERN = re.compile(r"\d+")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document filtering and boilerplate detection.

    A line is boilerplate if its document count on any host exceeds the fraction ``host_share`` of that host's
    documents or the absolute limit ``never_allowed``.

    Short phrases repeat by chance on large hosts, but lines of at least ``long_line_words`` words rarely do. These
    are also boilerplate if they appear in more than ``long_never_allowed`` documents, regardless of host size.

    Boilerplate is removed from every host where it appears in more than ``always_allowed`` documents, so that a
    line near the threshold is handled consistently across hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    host_share: float = 0.01
    always_allowed: int = 5
    never_allowed: int = 10_000
    max_removed_percent: int = 70
    long_line_words: int = 8
    long_never_allowed: int = 100


def evaluate_document_quality(
    docs_df: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``base_failed``, ``kept`` and removed line and word counts for each row.

    ``n_words`` counts words separated by ASCII whitespace, ``word_chars`` their code points, and ``n_symbols`` those
    matching ``SYMBOL_PATTERN``. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.

    Lines are compared across documents ignoring case, whitespace and numeric values; blank lines are never removed.
    Duplicate documents (all lines equal) are counted once, so they do not turn each other's lines into boilerplate.
    They also lose the same lines on all hosts, so deduplication still matches them.

    Null ``host_col`` values are treated as a single host. A null or empty text has no words and fails the base rules.
    Texts are never truncated. Duplicate rows and null ids each get a result, extra columns are ignored, and empty
    input produces empty output.
    """
    return _apply_quality_rules(docs_df, thresholds, host_col).select(
        "document.doc_id",
        *_METRIC_COLUMNS,
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def drop_boilerplate(
    docs_df: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Return the rows that pass ``evaluate_document_quality``, with boilerplate lines removed from ``text``."""
    affected_df = _apply_quality_rules(docs_df, thresholds, host_col).filter(
        "NOT kept OR n_removed_words > 0"
    )
    changes_df = materialize(
        affected_df.select("document", "kept", "removed_lines").distinct(),
        "line_verdicts",
    )
    nested_df = nest_columns(docs_df, document=document_key(), text=sanitized_text())
    # The changes grow with the corpus, so never broadcast them; a shuffle hash join avoids sorting the texts.
    retained_df = nested_df.join(
        changes_df.hint("shuffle_hash"), "document", "left"
    ).filter(F.coalesce("kept", F.lit(True)))
    lines = F.split("text", "\n")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
    )
    retained_lines = F.transform(
        F.array(lines),
        lambda all_lines: F.transform(retained_indices, lambda index: all_lines[index]),
    )[0]
    cleaned_text = F.when(F.col("kept"), F.array_join(retained_lines, "\n")).otherwise(
        F.col("row.text")
    )
    return retained_df.select(
        F.col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _apply_quality_rules(
    docs_df: DataFrame, thresholds: QualityThresholds, host_col: str
) -> DataFrame:
    metrics_df = docs_df.select(
        document_key().alias("document"),
        F.xxhash64(host_col).alias("host"),
        apply_text_kernel(lambda: _profile_texts, _PROFILE_DDL).alias("profile"),
    )
    profiles_df = metrics_df.select("document", "host", "profile.*")
    profiles_df = materialize(
        profiles_df.withColumn("copy", F.md5(F.col("lines").cast("string"))),
        "line_profiles",
    )
    joined_df = skew_join(
        profiles_df.drop("lines"),
        _find_boilerplate_lines(profiles_df, thresholds),
        "copy",
        "left",
    )
    n_words = F.col("n_words")
    n_removed_words = F.zeroifnull(
        F.aggregate("removed.n_words", F.lit(0).cast("long"), lambda acc, x: acc + x)
    )
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    return joined_df.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed
            & (100 * n_removed_words <= thresholds.max_removed_percent * n_words),
            "n_removed_words": n_removed_words,
            "removed_lines": F.coalesce("removed.number", F.array()),
        }
    )


def _find_boilerplate_lines(
    profiles_df: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the ``removed`` lines (``number``, ``n_words``) for each content hash (``copy``) with boilerplate."""
    deduplicated_df = profiles_df.select(
        "copy", F.col("host").cast("string"), "lines"
    ).dropDuplicates(["copy", "host"])
    deduplicated_df = materialize(deduplicated_df, "line_profiles")
    host_limit = F.least(
        F.count("*") * thresholds.host_share, F.lit(thresholds.never_allowed)
    )
    host_limits_df = deduplicated_df.groupBy("host").agg(host_limit.alias("allowed"))

    nonblank_lines = F.filter("lines", lambda line: line["n_words"] > 0)
    long_hashes = F.array_distinct(
        F.filter(
            nonblank_lines, lambda line: line["n_words"] >= thresholds.long_line_words
        )["hash"]
    )
    hashes_by_length = F.create_map(
        F.lit(True),
        long_hashes,
        F.lit(False),
        F.array_except(nonblank_lines["hash"], long_hashes),
    )
    occurrences_df = deduplicated_df.select(
        "host", F.explode(hashes_by_length).alias("is_long", "hashes")
    )
    occurrences_df = occurrences_df.select(
        "host", "is_long", F.explode("hashes").alias("hash")
    )
    line_counts_df = occurrences_df.groupBy("host", "hash").agg(
        F.count("*").alias("count"), F.bool_or("is_long").alias("is_long")
    )
    line_counts_df = materialize(
        line_counts_df.filter(F.col("count") > thresholds.always_allowed),
        "shared_lines",
    )
    is_template = F.col("is_long") & (F.col("count") > thresholds.long_never_allowed)
    boilerplate_df = skew_join(
        line_counts_df,
        host_limits_df,
        "host",
        "left_semi",
        is_template | (F.col("count") > F.col("allowed")),
    )
    frequent_lines_df = line_counts_df.join(
        boilerplate_df.select("hash").distinct(), "hash", "left_semi"
    )

    join_key = F.xxhash64("host", "hash").alias("host_line")
    lines_df = deduplicated_df.select(
        "copy", "host", F.posexplode("lines").alias("number", "line")
    ).select("*", "line.*")
    removed_df = lines_df.select("copy", "number", "n_words", join_key).join(
        materialize(frequent_lines_df.select(join_key), "frequent_lines"),
        "host_line",
        "left_semi",
    )
    return removed_df.groupBy("copy").agg(
        F.sort_array(F.collect_set(F.struct("number", "n_words"))).alias("removed")
    )


def _profile_texts(texts: pa.Array) -> pa.Array:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.values
    line_offsets = line_lists.offsets.to_numpy()
    words_by_line = split_on_whitespace(lines)
    words = words_by_line._replace(bounds=words_by_line.bounds[line_offsets])
    line_word_counts = np.diff(words_by_line.bounds)

    text_indices = np.repeat(np.arange(len(texts)), np.diff(line_offsets))
    is_duplicate = line_word_counts > 0
    is_duplicate[
        np.unique(
            text_indices * len(lines) + pc.dictionary_encode(lines).indices.to_numpy(),
            return_index=True,
        )[1]
    ] = 0
    metrics = [
        np.diff(words.bounds),
        words.total(pc.utf8_length(words.vocabulary).to_numpy()),
        words.total(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN).to_numpy()
        ),
        np.diff(sizes_to_offsets(is_duplicate)[line_offsets]),
        np.fromiter(map(_count_repeated_trigram_words, words.by_text()), np.int64),
    ]
    hashes = np.fromiter(map(_hash_line, lines.to_pylist()), np.uint64).view(np.int64)
    line_structs = pa.StructArray.from_arrays(
        [hashes, line_word_counts], ["hash", "n_words"]
    )
    lines_by_text = pa.ListArray.from_arrays(line_offsets, line_structs)
    return pa.StructArray.from_arrays(
        [*metrics, lines_by_text], [*_METRIC_COLUMNS, "lines"]
    )


def _hash_line(line: str) -> int:
    return xxh3_64_intdigest(
        _NUMBER_PATTERN.sub("0", " ".join(line.lower().split())).encode()
    )


def _count_repeated_trigram_words(codes: np.ndarray) -> int:
    if len(codes) < 4:
        return 0
    codes = codes.astype(np.int64)
    bigram_ids = np.unique(codes[:-2] << 32 | codes[1:-1], return_inverse=True)[1]
    _, trigram_ids, trigram_counts = np.unique(
        bigram_ids << 32 | codes[2:], return_inverse=True, return_counts=True
    )
    return np.count_nonzero(np.convolve(trigram_counts[trigram_ids] > 1, np.ones(3)))
