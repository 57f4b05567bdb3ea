"""Near-duplicate detection with SimHash (Charikar, 2002): fingerprinting, grouping and deduplication."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardwarden.llm.batches import apply_text_kernel
from cardwarden.llm.corpus import nest_columns, document_key, unnest_columns
from cardwarden.llm.hamming import (
    FINGERPRINT_BITS,
    MAX_CELL_ROWS,
    to_bit_matrix,
    find_hamming_edges,
)
from cardwarden.operators.components import connected_components
from cardwarden.operators.relational import first_per_group, skew_join
from cardwarden.runtime import materialize

SHINGLE_SIZE = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1


def fingerprint(text: bytes, shingle_size: int = SHINGLE_SIZE) -> int:
    """Compute the SimHash of a text: the bitwise majority of its word shingles' XXH64 hashes, including duplicates.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``shingle_size``
    words is a single shingle, and a text with no words hashes to 0. Tied bits are 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += to_bit_matrix(batch).sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes(), "little"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_DISTANCE,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the minimum id in the
    connected component, or null if all its ids are null. Null and empty texts have fingerprint 0, which is linked
    like any other. Exact duplicates share a fingerprint, which is searched only once. Texts are never truncated.
    Duplicate rows each get a result, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_size)
    canonical = _select_canonical_documents(fingerprints, max_distance, max_cell_rows)
    members = skew_join(
        fingerprints.select("document.doc_id", _to_hex("fingerprint").alias("node")),
        canonical,
        "node",
    )
    return members.select(
        "doc_id",
        F.col("node").alias("fingerprint"),
        F.col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_SIZE,
    max_distance: int = MAX_DISTANCE,
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Keep exactly one unmodified row per ``find_near_duplicate_groups`` group: the one with the minimum id.

    Null ids sort last, ties on id are broken by a hash of the text, and only one copy of a duplicate row is kept.
    """
    fingerprints = _compute_fingerprints(docs, shingle_size)
    counts = fingerprints.groupBy("document", _to_hex("fingerprint").alias("node")).agg(
        F.count("*").alias("n")
    )
    with_canonical = skew_join(
        counts,
        _select_canonical_documents(fingerprints, max_distance, max_cell_rows),
        "node",
    )
    duplicates = with_canonical.filter("document != leader OR n > 1").selectExpr(
        "document", "document = leader AS leads"
    )
    # Duplicates grow with the corpus, so never broadcast them; a shuffle hash join avoids sorting the texts.
    duplicates = materialize(duplicates, "duplicates").hint("shuffle_hash")
    nested = nest_columns(docs, document=document_key())
    deduped = nested.join(duplicates, "document", "left_anti")
    if not duplicates.filter("leads").isEmpty():
        copies = nested.join(duplicates.filter("leads"), "document", "left_semi")
        deduped = deduped.unionByName(
            first_per_group(
                copies, ["document"], [F.xxhash64(F.col("row").cast("string"))]
            )
        )
    return unnest_columns(deduped)


def _compute_fingerprints(docs: DataFrame, shingle_size: int) -> DataFrame:
    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes = [
            fingerprint(text, shingle_size)
            for text in texts.view(pa.binary()).to_pylist()
        ]
        return pa.array(np.array(hashes, np.uint64).view(np.int64))

    fingerprints = docs.select(
        document_key().alias("document"),
        apply_text_kernel(lambda: hash_batch, "long").alias("fingerprint"),
    )
    return materialize(fingerprints, "fingerprints")


def _to_hex(column: str) -> Column:
    return F.lpad(F.lower(F.hex(column)), 16, "0")


def _min_document_key(key_col: str) -> Column:
    return F.min(
        F.struct(F.col(key_col)["doc_id"].isNull(), F.col(key_col).alias("document"))
    )["document"]


def _select_canonical_documents(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int
) -> DataFrame:
    """Map each distinct fingerprint (``node``) to the canonical document of its group (``leader``)."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            _min_document_key("document").alias("first")
        ),
        "fingerprints",
    )
    edges = find_hamming_edges(distinct, max_distance, max_cell_rows)
    components = connected_components(
        edges.select(_to_hex("one").alias("one"), _to_hex("other").alias("other"))
    )
    nodes = distinct.select(_to_hex("fingerprint").alias("node"), "first")
    linked = materialize(nodes.join(components, "node"), "linked_fingerprints")
    canonical = linked.groupBy("component").agg(
        _min_document_key("first").alias("leader")
    )
    with_canonical = nodes.join(
        skew_join(linked, canonical, "component").select("node", "leader"),
        "node",
        "left",
    )
    return with_canonical.select("node", F.coalesce("leader", "first").alias("leader"))
