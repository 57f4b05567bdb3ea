"""Learn a toxicity lexicon from labeled documents and calibrate its score."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cardwarden.llm.batches import TextKernel, apply_text_kernel, slice_texts
from cardwarden.llm.corpus import sanitized_text
from cardwarden.llm.toxicity import (
    LENGTH_OFFSET,
    TextNormalizer,
    Lexicon,
    LexiconMatcher,
)
from cardwarden.operators.relational import first_per_group, union_all
from cardwarden.runtime import materialize

_NUM_FOLDS = 5
_STEM_LENGTHS = range(3, 9)
# A stem is counted once per distinct word form in a text, up to this cap. Several forms are stronger evidence than
# a single mention, while the cap keeps a long text from dominating the counts.
_FORMS_PER_EXAMPLE = 3

# An entry must be this many times more common in toxic documents, and reach this G statistic (p < 0.0002).
_MIN_LIFT = 10.0
_MIN_SIGNIFICANCE = 14.0
# The lift at which an entry gets half the maximum weight.
_HALF_WEIGHT_LIFT = 20.0

_MINHASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def learn_lexicon(
    docs_df: DataFrame,
    labels_df: DataFrame,
    base_lexicon: Lexicon | None = None,
    max_examples_per_class: int = 8_000,
    max_entries: int = 20_000,
) -> Lexicon:
    """Extend ``base_lexicon`` with the words and stems that predict a ``toxic`` label of 1 rather than 0.

    Trains on at most ``max_examples_per_class`` documents per class, sampled by a hash of their id, and keeps the
    ``max_entries`` most significant entries. These two limits bound the data collected to the driver. Null and
    conflicting labels are ignored. Returns ``base_lexicon`` if either class has no examples.
    """
    base_lexicon = base_lexicon or Lexicon()
    examples_df = _sample_examples(docs_df, labels_df, max_examples_per_class)
    fold_sizes = np.zeros((_NUM_FOLDS, 2), np.int64)
    for fold, toxic, count in examples_df.groupBy("fold", "toxic").count().collect():
        fold_sizes[fold, toxic] = count
    if not fold_sizes.sum(axis=0).all():
        return base_lexicon

    entries, counts = _select_candidates(
        examples_df, fold_sizes.sum(axis=0), max_entries
    )
    prefix_pairs = _find_prefix_pairs(entries)

    def fit_excluding(held_out_folds: list[int]) -> Lexicon:
        train_counts = np.delete(counts, held_out_folds, axis=1).sum(axis=1)
        weights = _compute_weights(
            train_counts,
            np.delete(fold_sizes, held_out_folds, axis=0).sum(axis=0),
            prefix_pairs,
        )
        learned_weights = {
            entry: weight for entry, weight in zip(entries, weights.tolist()) if weight
        }
        return replace(
            base_lexicon, weights={**learned_weights, **base_lexicon.weights}
        )

    return _calibrate_lexicon(
        fit_excluding([]),
        _evaluate_out_of_fold(
            examples_df, [fit_excluding([fold]) for fold in range(_NUM_FOLDS)]
        ),
    )


def _sample_examples(
    docs_df: DataFrame, labels_df: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample examples and approximately deduplicate them, so that rare words in duplicated texts do not look toxic."""
    mean_labels_df = (
        labels_df.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("toxic").alias("toxic"))
    )
    sampled_labels_df = union_all(
        mean_labels_df.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = materialize(
        texts_df.select(
            F.xxhash64("doc_id", "text").alias("draw"),
            F.col("toxic").cast("int"),
            sanitized_text().alias("text"),
            apply_text_kernel(lambda: _compute_minhashes, "array<long>").alias(
                "sketch"
            ),
        ),
        "lexicon_examples",
    )
    signatures_df = sample_df.select("draw", "toxic", "sketch")
    for hash_index in range(len(_MINHASH_MULTIPLIERS)):
        signatures_df = first_per_group(
            signatures_df.withColumn("least", F.col("sketch")[hash_index]),
            ["toxic", "least"],
            ["draw"],
        )
    deduplicated_df = sample_df.join(
        F.broadcast(materialize(signatures_df.select("draw"), "lexicon_examples")),
        "draw",
        "left_semi",
    )
    return deduplicated_df.select(
        "draw",
        "text",
        "toxic",
        F.pmod("draw", F.lit(_NUM_FOLDS)).cast("int").alias("fold"),
    )


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Return the MinHash signature of each text's five-word shingles."""

    def compute_signature(text: bytes) -> np.ndarray:
        words = text.split()
        shingles = (
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
        )
        hashes = np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64)
        return np.outer(_MINHASH_MULTIPLIERS, hashes).min(axis=1).view(np.int64)

    return pa.array(
        map(compute_signature, texts.view(pa.binary()).to_pylist()),
        pa.list_(pa.int64()),
    )


def _select_candidates(
    examples_df: DataFrame, class_sizes: np.ndarray, max_entries: int
) -> tuple[list[str], np.ndarray]:
    """Return the most predictive entries and their occurrence counts by fold and class."""

    def create_kernel() -> TextKernel:
        normalizer = TextNormalizer()
        return lambda texts: pa.array(
            [
                " ".join(sorted(set(normalizer.words(text))))
                for text in texts.to_pylist()
            ]
        )

    def extract_stems(length: int) -> Column:
        def should_count(word: Column, index: Column) -> Column:
            earlier_word = F.coalesce(
                F.get("words", index - _FORMS_PER_EXAMPLE), F.lit("")
            )
            return (F.length(word) >= length) & ~earlier_word.startswith(
                F.left(word, F.lit(length))
            )

        return F.transform(
            F.filter("words", should_count),
            lambda word: F.concat(F.left(word, F.lit(length)), F.lit("*")),
        )

    tokenized_df = examples_df.withColumn(
        "words",
        F.array_remove(F.split(apply_text_kernel(create_kernel, "string"), " "), ""),
    )
    entry = F.explode(F.concat("words", *map(extract_stems, _STEM_LENGTHS))).alias(
        "entry"
    )
    count_exprs = (
        F.count_if(F.expr(f"fold = {fold} AND toxic = {toxic}"))
        for fold in range(_NUM_FOLDS)
        for toxic in (0, 1)
    )
    toxic_example_id = F.when(F.col("toxic") == 1, F.col("draw"))
    entry_stats_df = (
        tokenized_df.select("draw", "fold", "toxic", entry)
        .groupBy("entry")
        .agg(
            F.array(*count_exprs).alias("counts"),
            F.sum(1 - F.col("toxic")).alias("clean"),
            F.sum("toxic").alias("toxic"),
            (F.min(toxic_example_id) < F.max(toxic_example_id)).alias("in_several"),
        )
    )
    lift = (
        F.col("toxic") / (F.col("clean") + 1) * float(class_sizes[0] / class_sizes[1])
    )
    candidates_df = entry_stats_df.filter(
        F.col("in_several") & (F.col("toxic") >= 3) & (lift >= _MIN_LIFT / 2)
    )
    top_rows = (
        candidates_df.orderBy(F.desc(F.col("toxic") * F.log(lift)), "entry")
        .limit(max_entries)
        .collect()
    )
    return [row.entry for row in top_rows], np.array(
        [row.counts for row in top_rows], np.int64
    ).reshape(-1, _NUM_FOLDS, 2)


def _find_prefix_pairs(entries: list[str]) -> np.ndarray:
    """Return a two-row array of entry indices that pairs each stem with the longer entries it is a prefix of."""
    index_by_entry = {entry: index for index, entry in enumerate(entries)}
    pairs = [
        (index_by_entry[stem], index)
        for entry, index in index_by_entry.items()
        for length in _STEM_LENGTHS
        if length < len(entry.rstrip("*"))
        and (stem := entry[:length] + "*") in index_by_entry
    ]
    return np.array(pairs, np.int64).reshape(-1, 2).T


def _compute_weights(
    counts: np.ndarray, class_sizes: np.ndarray, prefix_pairs: np.ndarray
) -> np.ndarray:
    """Compute each entry's weight in [0, 1) from its clean and toxic counts; 0 if lift or significance is too low.

    A stem whose lift is explained by one longer entry also gets 0, so ``worthless`` does not cause ``worth`` to match.
    """
    class_sizes = np.maximum(class_sizes, 1)

    def compute_lift(entry_counts: np.ndarray) -> np.ndarray:
        return (
            entry_counts[:, 1]
            / (entry_counts[:, 0] + 1)
            * class_sizes[0]
            / class_sizes[1]
        )

    lift = compute_lift(counts)
    expected = np.outer(
        np.maximum(counts.sum(axis=1), 1), class_sizes / class_sizes.sum()
    )
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=1)
    weights = np.where(
        (lift >= _MIN_LIFT) & (g_statistic >= _MIN_SIGNIFICANCE),
        lift / (lift + _HALF_WEIGHT_LIFT),
        0,
    )
    stem_indices, longer_indices = prefix_pairs
    weights[
        stem_indices[
            (weights[longer_indices] > 0)
            & (
                compute_lift(counts[stem_indices] - counts[longer_indices])
                < _MIN_LIFT / 2
            )
        ]
    ] = 0
    return weights


def _evaluate_out_of_fold(
    examples_df: DataFrame, lexicons: list[Lexicon]
) -> np.ndarray:
    """Return the match weight, word count and label of each example that matches its out-of-fold lexicon."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matchers = list(map(LexiconMatcher, lexicons))
        for rows in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in slice_texts(batch["text"])
        ):
            results = [
                (*matchers[fold].measure(text), toxic)
                for text, toxic, fold in zip(*rows.to_pydict().values())
            ]
            yield pa.record_batch(
                list(np.array(results, float).T), ["weight", "n_words", "toxic"]
            )

    labeled_df = examples_df.select("text", "toxic", "fold")
    matched_df = labeled_df.mapInArrow(
        score_partition, "weight double, n_words double, toxic double"
    ).filter("weight > 0")
    return np.array(sorted(matched_df.collect()), float).reshape(-1, 3)


def _calibrate_lexicon(lexicon: Lexicon, out_of_fold_results: np.ndarray) -> Lexicon:
    """Fit the score coefficients by logistic regression, regularized toward the lexicon's current values."""
    weight, n_words, toxic = out_of_fold_results.T
    features = np.column_stack(
        (np.ones(len(toxic)), np.log(weight), -np.log(n_words + LENGTH_OFFSET))
    )
    prior = coefficients = np.array(
        [lexicon.bias, lexicon.match_slope, lexicon.length_slope]
    )
    # This step size never overshoots, because the derivative of the logistic function is at most 1/4.
    step = np.linalg.inv(features.T @ features / 4 + np.eye(3))
    for _ in range(2000):
        predicted = np.exp(-np.logaddexp(0, -features @ coefficients))
        coefficients = coefficients + step @ (
            features.T @ (toxic - predicted) - (coefficients - prior)
        )
    bias, match_slope, length_slope = coefficients.tolist()
    if match_slope <= 0:
        return lexicon
    return replace(
        lexicon, bias=bias, match_slope=match_slope, length_slope=length_slope
    )
