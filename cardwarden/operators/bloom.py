"""A distributed Bloom filter stored as a table, so its size is not limited by a single machine's memory.

All bits for a value fall in one 64-bit word (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). Building the filter is therefore an aggregation by word, and probing it is an equi-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_DDL = "page_no bigint, words array<bigint>, total_words bigint"

# 16 bits per value and 6 hash functions give a false positive rate of about 0.4%.
_VALUES_PER_WORD = 4
_NUM_HASHES = 6
_WORDS_PER_PAGE = 1024


def _word_no(column: str, total_words: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(total_words))


def _build_bit_mask(column: str) -> Column:
    rehashed = F.xxhash64(F.xxhash64(column))
    bits = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), _extract_bit_index(rehashed, n)
        )
        for n in range(_NUM_HASHES)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _extract_bit_index(hash_value: Column, hash_index: int) -> Column:
    return F.shiftright(hash_value, 6 * hash_index).bitwiseAND(63).cast("int")


def build_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter over ``column``, sized at two bytes per input row, and return one row per page."""
    total_words = df.count() // _VALUES_PER_WORD + 1
    zero_words = df.sparkSession.range(total_words).selectExpr(
        "id AS word_no", "0L AS word"
    )
    words = (
        df.select(
            _word_no(column, total_words).alias("word_no"),
            _build_bit_mask(column).alias("word"),
        )
        .unionByName(zero_words)
        .groupBy("word_no")
        .agg(F.bit_or("word").alias("word"))
    )
    return words.groupBy(F.expr(f"word_no div {_WORDS_PER_PAGE}").alias("page_no")).agg(
        F.sort_array(F.collect_list(F.struct("word_no", "word")))["word"].alias(
            "words"
        ),
        F.lit(total_words).alias("total_words"),
    )


def probe_filter(
    df: DataFrame, column: str, pages: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: false if the value is definitely not in the filter, true if it might be."""
    total_words = pages.select("total_words").first()[0]
    words = pages.select(
        "page_no", F.posexplode("words").alias("offset", "_word")
    ).select(
        (F.col("page_no") * _WORDS_PER_PAGE + F.col("offset")).alias("_word_no"),
        "_word",
    )
    joined = df.withColumn("_word_no", _word_no(column, total_words)).join(
        words, "_word_no"
    )
    return joined.select(
        *df.columns,
        (
            F.col("_word").bitwiseAND(_build_bit_mask(column))
            == _build_bit_mask(column)
        ).alias(output_col),
    )
