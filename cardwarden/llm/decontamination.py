"""Detect documents that contain a benchmark item, even fragmented or reordered, using greedy string tiling.

1. A *seed* is the hash of ``min_match`` consecutive words. A fixed-size bitmap of the benchmark's seeds prefilters
   each document down to an *excerpt*: the words that may be part of a tile. Most documents have no excerpt.
2. Excerpts are deduplicated and joined to items on their seeds, so an excerpt shared by many documents is joined once.
3. Each candidate pair is tiled, and is a match if its tiles cover enough of the item.

The corpus is scanned once and never shuffled, and there is no limit on the benchmark's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cardwarden.llm.batches import apply_text_kernel, extract_lowercase_words
from cardwarden.llm.corpus import nest_columns, document_key, unnest_columns
from cardwarden.llm.tiling import find_greedy_tiles, compute_rolling_hashes
from cardwarden.operators.relational import skew_join
from cardwarden.runtime import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
# Approximate bitmap bits per seed, capped at 64 MB in total. Extra false positives only make the excerpts longer.
_BITS_PER_SEED = 4096
_MAX_BITMAP_BITS = 29
# Sentinel that marks omitted words in an excerpt. It never equals a word hash.
_SEPARATOR_HASH = 0

_TILES_TYPE = pa.list_(
    pa.struct({"item_start": pa.int32(), "doc_start": pa.int32(), "length": pa.int32()})
)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return every pair of ``document`` (id and text hash) and ``item_id`` with ``coverage`` >= ``min_coverage``.

    Words are runs of letters and digits, compared in lower case. Coverage is the fraction of the item's words covered
    by ``tiles``, which use zero-based word positions. Null texts and texts with fewer than ``min_match`` words have no
    tiles and match nothing. Duplicate documents or items produce a single pair; null ids are kept.
    """
    items = _prepare_benchmark_items(benchmark, min_match, min_coverage)
    n_seeds, min_excerpt_words = items.agg(
        F.sum(F.size("seeds")), F.min("needed")
    ).first()
    excerpt = _extract_candidate_excerpt(
        _broadcast_seed_bitmap(items, n_seeds or 0), min_match, min_excerpt_words or 0
    )
    extracted = docs.select(document_key().alias("document"), F.inline(excerpt))
    excerpts = materialize(
        extracted.withColumn("excerpt", F.md5(F.col("words").cast("string"))),
        "excerpts",
    )

    unique_excerpts = excerpts.select("excerpt", "words", "seeds").dropDuplicates(
        ["excerpt"]
    )
    probes = unique_excerpts.select(
        "excerpt",
        F.size("words").alias("n_words"),
        _explode_seeds(F.array_distinct("seeds")),
    )
    seed_matches = skew_join(
        probes,
        _prune_common_seeds(items, min_match),
        "seed",
        condition=F.col("n_words") >= F.col("needed"),
    )
    pairs = skew_join(
        seed_matches.select("excerpt", "item").distinct(),
        unique_excerpts.drop("seeds"),
        "excerpt",
    )
    pairs = skew_join(
        pairs,
        items.select("item", "item_id", "needed", F.col("words").alias("item_words")),
        "item",
    )

    @F.arrow_udf("array<struct<item_start int, doc_start int, length int>>")
    def find_tiles(item_words: pa.Array, doc_words: pa.Array) -> pa.Array:
        sequences = (
            (item.values.to_numpy(), doc.values.to_numpy())
            for item, doc in zip(item_words, doc_words)
        )
        return pa.array(
            [find_greedy_tiles(item, doc, min_match) for item, doc in sequences],
            _TILES_TYPE,
        )

    n_covered = F.aggregate(
        "tiles.length", F.lit(0), lambda total, length: total + length
    )
    tiled = pairs.withColumn(
        "tiles", F.explode(F.array(find_tiles("item_words", "words")))
    ).filter(n_covered >= F.col("needed"))
    matches = tiled.select(
        "excerpt",
        "item_id",
        (n_covered / F.size("item_words")).alias("coverage"),
        "tiles",
    )
    doc_tiles = F.transform(
        "tiles",
        lambda tile: tile.withField("doc_start", F.col("places")[tile["doc_start"]]),
    )
    overlaps = skew_join(
        excerpts.select("excerpt", "document", "places").distinct(), matches, "excerpt"
    )
    return materialize(
        overlaps.select("document", "item_id", "coverage", doc_tiles.alias("tiles")),
        "overlaps",
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the top benchmark match for each input row.

    ``item_id``, ``coverage`` and ``n_tiles`` describe the item with the highest coverage, with ties broken by the
    lowest id. A clean document gets a null item and zeros, as does a null or empty text, and every text if the
    benchmark is empty. Texts are searched in full regardless of length. Duplicate rows and null ids each get a result,
    other columns are ignored, and empty input gives empty output.
    """
    top_match = F.min(
        F.struct(
            (-F.col("coverage")).alias("rank"),
            "item_id",
            F.size("tiles").alias("n_tiles"),
        )
    )
    overlaps = find_overlaps(docs, benchmark, min_match, min_coverage)
    overlap_stats = overlaps.groupBy("document").agg(
        F.count("*").alias("n_items"), top_match.alias("worst")
    )
    docs_with_stats = docs.select(document_key().alias("document")).join(
        overlap_stats, "document", "left"
    )
    return docs_with_stats.select(
        "document.doc_id",
        F.col("worst").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "worst.item_id",
        F.zeroifnull(-F.col("worst.rank")).alias("coverage"),
        F.zeroifnull("worst.n_tiles").alias("n_tiles"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Drop the rows reported by ``find_overlaps`` and return the rest unchanged."""
    contaminated = (
        find_overlaps(docs, benchmark, min_match, min_coverage)
        .select("document")
        .distinct()
    )
    return unnest_columns(
        nest_columns(docs, document=document_key()).join(
            materialize(contaminated, "leaks"), "document", "left_anti"
        )
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = extract_lowercase_words(texts, _WORD_CHARACTERS)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.vocabulary.view(pa.binary()).to_pylist()),
        np.uint64,
    )
    return (hashes | np.uint64(1)).view(np.int64)[words.codes], words.bounds


def _explode_seeds(seeds: Column) -> Column:
    """Explode seeds as strings, because ``skew_join`` requires a string join key."""
    return F.explode(seeds.cast("array<string>")).alias("seed")


def _prepare_benchmark_items(
    benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return the distinct items' ``words`` and ``seeds``, and the number of covered words ``needed`` for a match."""

    def hash_items(texts: pa.Array) -> pa.Array:
        hashes, offsets = _hash_words(texts)
        words = np.split(hashes, offsets[1:-1])
        seeds = [compute_rolling_hashes(item, min_match) for item in words]
        columns = [pa.array(values, pa.list_(pa.int64())) for values in (words, seeds)]
        return pa.StructArray.from_arrays(columns, ["words", "seeds"])

    items = benchmark.select("item_id", "text").distinct()
    hashed_items = items.select(
        F.md5(F.to_json(F.struct("item_id", "text"))).alias("item"),
        "item_id",
        F.inline(
            F.array(
                apply_text_kernel(
                    lambda: hash_items, "words array<long>, seeds array<long>"
                )
            )
        ),
    )
    min_covered = F.greatest(
        F.ceil(F.size("words") * min_coverage - 1e-9), F.lit(min_match)
    ).cast("int")
    return materialize(
        hashed_items.filter(F.size("seeds") > 0).withColumn("needed", min_covered),
        "benchmark_items",
    )


def _broadcast_seed_bitmap(items: DataFrame, n_seeds: int) -> Broadcast:
    """Build and broadcast a bitmap in which each seed sets the bit indexed by its leading bits."""
    index_bits = min(max(n_seeds * _BITS_PER_SEED, 64).bit_length(), _MAX_BITMAP_BITS)
    bit_indices = items.select(F.explode("seeds").alias("seed")).select(
        F.shiftrightunsigned("seed", 64 - index_bits).alias("at")
    )
    blocks = bit_indices.groupBy(F.expr("at >> 6").alias("cell")).agg(
        F.expr("bit_or(1L << int(at & 63))").alias("bits")
    )
    block_table = blocks.toArrow()
    bitmap = np.zeros(1 << index_bits - 6, "<i8")
    bitmap[block_table["cell"].to_numpy()] = block_table["bits"].to_numpy()
    return items.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _extract_candidate_excerpt(
    bitmap: Broadcast, min_match: int, min_words: int
) -> Column:
    """Return the document's excerpt as a single-element array, or an empty array if too short to match any item."""

    def extract_excerpts(texts: pa.Array) -> pa.Array:
        words, offsets = _hash_words(texts)
        seeds = compute_rolling_hashes(words, min_match)
        bit_indices = (
            seeds.view(np.uint64) >> np.uint64(62 - len(bitmap.value).bit_length())
        ).view(np.int64)
        hits = np.flatnonzero(
            bitmap.value[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        )
        hits = hits[
            hits + min_match <= offsets[np.searchsorted(offsets, hits, "right")]
        ]

        def build_excerpt(doc_offset: int, starts: np.ndarray) -> list[tuple]:
            if not len(starts) or len(starts) * min_match < min_words:
                return []
            positions = np.unique(starts[:, None] + np.arange(min_match))
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            excerpt = (
                np.insert(words[positions], gaps, _SEPARATOR_HASH),
                np.insert(positions - doc_offset, gaps, -1),
                seeds[starts],
            )
            return (
                [tuple(part.tolist() for part in excerpt)]
                if len(positions) >= min_words
                else []
            )

        fields = {"words": pa.int64(), "places": pa.int32(), "seeds": pa.int64()}
        excerpts = map(
            build_excerpt,
            offsets[:-1].tolist(),
            np.split(hits, np.searchsorted(hits, offsets[1:-1])),
        )
        return pa.array(
            excerpts,
            pa.list_(
                pa.struct({name: pa.list_(dtype) for name, dtype in fields.items()})
            ),
        )

    return apply_text_kernel(
        lambda: extract_excerpts,
        "array<struct<words array<long>, places array<int>, seeds array<long>>>",
    )


def _prune_common_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Drop each item's most frequent seeds, as long as those alone cannot cover enough of the item for a match.

    This prefix filtering loses no matches, and stops a phrase shared by all items from pairing each of them with every
    document that contains it.
    """
    seeds = items.select(
        "item",
        "needed",
        F.posexplode(F.col("seeds").cast("array<string>")).alias("at", "seed"),
    )
    seed_freqs = skew_join(
        seeds, seeds.groupBy("seed").agg(F.count("*").alias("uses")), "seed"
    )
    words = seed_freqs.select(
        "*", F.explode(F.sequence("at", F.col("at") + min_match - 1)).alias("word")
    )
    max_freqs = words.groupBy("item", "needed", "word").agg(
        F.max("uses").alias("cutoff")
    )
    ranked = max_freqs.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("item").orderBy(F.desc("cutoff"))),
    )
    cutoffs = ranked.filter("rank = needed").select("item", "cutoff")
    return (
        seed_freqs.join(cutoffs, "item")
        .filter("uses <= cutoff")
        .select("seed", "item", "needed")
        .distinct()
    )
