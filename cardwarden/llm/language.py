"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language has a character n-gram model of its words. A document is modeled as a mixture in which every word
comes from one language, with proportions estimated by expectation-maximization (EM). Languages are added greedily,
and only if the log-likelihood gain exceeds a penalty, so that a few loanwords do not make a text multilingual.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.batches import (
    TextKernel,
    sizes_to_offsets,
    apply_text_kernel,
    extract_lowercase_words,
    slice_by_size,
    prepare_udf_text,
    slice_texts,
)

UNDETERMINED = "und"

_LETTERS = r"\p{L}"
_NGRAM_ORDER = 4
_WORD_PADDING = " " * (_NGRAM_ORDER - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Pseudo-count for backing off to the next shorter context; the empty context backs off to a uniform alphabet.
_BACKOFF_WEIGHT = 8.0
_ALPHABET_SIZE = 10_000
# Floor on a word's likelihood relative to its most likely language, since names can appear in any language.
_LOANWORD_PROBABILITY = 1e-4

_MAX_MODEL_BYTES = 512 << 20
_MAX_CELLS = 1 << 20
_MAX_ITERATIONS = 100

_RESULT_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "shares": pa.map_(pa.string(), pa.float64()),
    }
)


class LanguageModel(NamedTuple):
    """Hashed character n-gram counts, indexed ``counts[bucket, language]``; bucket 0 holds the character total."""

    languages: list[str]
    counts: np.ndarray


def train_language_model(docs_df: DataFrame, bucket_bits: int = 18) -> LanguageModel:
    """Count character n-grams over the full text of every document with a non-null ``lang``.

    The model stores ``2 ** bucket_bits`` counts per language regardless of corpus size. Raises ``ValueError`` if it
    would exceed 512 MB.
    """
    labeled_df = docs_df.filter(F.col("lang").isNotNull()).select(
        "lang", prepare_udf_text()
    )
    max_languages = _MAX_MODEL_BYTES // (4 << bucket_bits)
    languages = sorted(
        row.lang
        for row in labeled_df.select("lang")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages need fewer than {bucket_bits} bucket bits"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(1 << bucket_bits))
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for batch_slice in slice_texts(texts):
                    words = extract_lowercase_words(texts[batch_slice], _LETTERS)
                    frequencies = np.repeat(
                        np.bincount(words.codes), _padded_lengths(words.vocabulary)
                    )
                    for buckets in _hash_ngrams(words.vocabulary, bucket_bits):
                        totals[lang] += np.bincount(
                            buckets[1:], frequencies, 1 << bucket_bits
                        )
        for lang, total in totals.items():
            nonzero_buckets = np.flatnonzero(total)
            yield pa.record_batch(
                {
                    "cell": nonzero_buckets * len(languages) + languages.index(lang),
                    "n": total[nonzero_buckets],
                }
            )

    counts_table = (
        labeled_df.mapInArrow(count_ngrams, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((1 << bucket_bits, len(languages)), np.float32)
    counts.flat[counts_table["cell"].to_numpy()] = counts_table["n"].to_numpy()
    nonempty_indices = np.flatnonzero(counts[0])
    return LanguageModel(
        [languages[index] for index in nonempty_indices],
        counts.take(nonempty_indices, axis=1),
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, penalty: float = 4.0
) -> DataFrame:
    """Return ``doc_id``, the language ``shares``, the top language as ``lang_pred`` and a ``score`` for each row.

    Each additional language must improve the log-likelihood by ``penalty * log(words + 1)``. The score is the largest
    share, discounted if an unselected language fits the text about as well. Ties are broken by language name.
    Null texts, texts without letters, and all texts under a model with no languages get ``und`` with score 0.
    Texts are never truncated. Duplicate rows and null ids each get a result, extra columns are ignored, and
    empty input produces empty output.
    """
    languages = model.languages
    broadcast_counts = docs_df.sparkSession.sparkContext.broadcast(model.counts)

    def classify_text(likelihoods: np.ndarray) -> tuple:
        if not likelihoods.size:
            return UNDETERMINED, 0.0, []
        selected, shares, confidence = select_languages(likelihoods, penalty)
        language_shares = [
            (languages[index], share) for index, share in zip(selected, shares.tolist())
        ]
        return (
            language_shares[0][0],
            min(language_shares[0][1] * confidence, 1.0),
            language_shares,
        )

    def create_kernel() -> TextKernel:
        def classify_batch(texts: pa.Array) -> pa.Array:
            words = extract_lowercase_words(texts, _LETTERS)
            likelihoods = compute_word_likelihoods(
                words.vocabulary, broadcast_counts.value
            )
            return pa.array(
                [
                    classify_text(likelihoods.take(codes, axis=0))
                    for codes in words.by_text()
                ],
                _RESULT_TYPE,
            )

        return classify_batch

    prediction = apply_text_kernel(
        create_kernel, "lang_pred string, score double, shares map<string, double>"
    )
    return docs_df.select("doc_id", prediction.alias("found")).select(
        "doc_id", "found.*"
    )


def compute_word_likelihoods(words: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Return a ``[word, language]`` matrix of likelihoods, relative to each word's most likely language."""
    lengths = _padded_lengths(words)
    n_languages = counts.shape[1]
    log_probs = np.zeros((len(words), n_languages))
    for batch_slice in slice_by_size(lengths, _MAX_CELLS // max(n_languages, 1)):
        buckets_by_order = _hash_ngrams(
            words[batch_slice], len(counts).bit_length() - 1
        )
        probability = np.float32(1 / _ALPHABET_SIZE)
        context_counts = counts.take(next(buckets_by_order), axis=0)
        for buckets in buckets_by_order:
            ngram_counts = counts.take(buckets, axis=0)
            # An n-gram's count can only exceed its prefix's count through a hash collision, so cap it.
            probability = (
                np.minimum(ngram_counts[1:], context_counts[:-1])
                + _BACKOFF_WEIGHT * probability
            ) / (context_counts[:-1] + _BACKOFF_WEIGHT)
            context_counts = ngram_counts
        log_probs[batch_slice] = np.add.reduceat(
            np.log(np.maximum(probability, 1e-30)),
            sizes_to_offsets(lengths[batch_slice])[:-1],
        )
    return np.maximum(
        np.exp(log_probs - log_probs.max(axis=1, keepdims=True, initial=-np.inf)),
        _LOANWORD_PROBABILITY,
    )


def fit_mixture(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the maximum-likelihood language proportions with EM and return them with the log-likelihood."""
    n_words, n_languages = likelihoods.shape
    shares = np.full(n_languages, 1 / n_languages)
    for _ in range(_MAX_ITERATIONS):
        gradient = np.reciprocal(likelihoods @ shares) @ likelihoods
        shares *= gradient / n_words
        # The log-likelihood is concave, so this difference bounds the remaining improvement.
        if gradient.max() - n_words < 0.1:
            break
    return shares, float(np.log(likelihoods @ shares).sum())


def select_languages(
    likelihoods: np.ndarray, penalty: float
) -> tuple[list[int], np.ndarray, float]:
    """Return a text's languages in descending order of share, their shares, and a confidence.

    The confidence is the probability that no unselected language should be the top language instead.
    """
    min_gain = penalty * np.log(len(likelihoods) + 1)
    monolingual_logliks = np.ones(len(likelihoods)) @ np.log(likelihoods)
    selected, shares, loglik = (
        [int(monolingual_logliks.argmax())],
        np.ones(1),
        monolingual_logliks.max(),
    )
    all_shares, max_loglik = fit_mixture(likelihoods)
    for language in np.argsort(-all_shares, kind="stable").tolist():
        if language not in selected and max_loglik - loglik > min_gain:
            candidate_shares, candidate_loglik = fit_mixture(
                likelihoods[:, [*selected, language]]
            )
            if candidate_loglik - loglik > min_gain:
                selected, shares, loglik = (
                    [*selected, language],
                    candidate_shares,
                    candidate_loglik,
                )
    alternative_odds = np.exp(monolingual_logliks - monolingual_logliks.max())
    alternative_odds[selected] = 0
    order = np.lexsort((selected, -shares))
    return (
        [selected[index] for index in order],
        shares[order],
        float(1 / (1 + alternative_odds.sum())),
    )


def _padded_lengths(words: pa.Array) -> np.ndarray:
    return pc.utf8_length(words).to_numpy() + len(_WORD_PADDING)


def _hash_ngrams(words: pa.Array, bucket_bits: int) -> Iterator[np.ndarray]:
    """For each order n from 0 up, yield the hash bucket of the n-gram ending at each character of the padded words.

    Every array starts one character early, so that it also includes the context of the first character.
    """
    padded_text = _WORD_PADDING.join([" ", *words.to_pylist(), ""])
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    hashes = np.zeros(len(code_points) - len(_WORD_PADDING), np.uint64)
    yield np.zeros(len(hashes), np.int64)
    for lag in range(_NGRAM_ORDER):
        hashes = (
            hashes
            ^ (hashes >> np.uint64(29))
            ^ code_points[len(_WORD_PADDING) - lag : len(code_points) - lag]
        ) * _HASH_MULTIPLIER
        yield np.maximum(hashes >> np.uint64(64 - bucket_bits), 1).view(np.int64)
