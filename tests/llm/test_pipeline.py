"""End-to-end corpus pipeline tests. All documents, including the toxic one, are synthetic."""

import zlib

import numpy as np
import pytest

from cardwarden.llm import queries
from cardwarden.llm.corpus import BENCHMARK, DOCUMENTS, LABELS
from cardwarden.llm.stages import PACKING_VOCABULARY
from cardwarden.runtime import materialize
from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tests.llm.test_encoding import build_reference_tokenizer
from tests.llm.test_packing import validate_and_count_sequences
from tests.support.compare import assert_same_rows, collect_rows


def write_corpus(spark, folder, rows_by_table):
    for table in (DOCUMENTS, LABELS, BENCHMARK):
        create_df(spark, table.ddl, rows_by_table.get(table, [])).write.parquet(
            table.path_in(str(folder))
        )
    return str(folder)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    pages = [
        (
            100 + n,
            f"{generate_text(100 + n, 60)}\nAll rights reserved {n}.",
            "en",
            "site",
        )
        for n in range(8)
    ]
    bad_rows = [
        (20, generate_text(20, 60) + " you 1diot, you m0ron"),
        (200, generate_text(100, 60).upper()),
        (22, f"{generate_text(22, 60)} {generate_text(500, 20)}"),
    ]
    rows = EDGE_CASE_ROWS + pages + bad_rows
    folder = write_corpus(
        spark, tmp_path, {DOCUMENTS: rows, BENCHMARK: [(1, generate_text(500, 20))]}
    )
    docs = with_conflicting_columns(documents(spark, rows))
    expected_dtypes = docs.dtypes
    expected_ids = [row[:1] for row in rows]
    for (name, stage), dropped_ids in zip(
        STAGES, [[20], [1, 2, 3, 4, 5, 6, 8, None, 2**62], [200, -9], [22]]
    ):
        docs = materialize(stage(spark, docs, folder), name)
        for doc_id in dropped_ids:
            expected_ids.remove((doc_id,))
        assert docs.dtypes == expected_dtypes
        assert_same_rows(collect_rows(docs.select("doc_id")), expected_ids)

    text = generate_text(103, 60)
    assert collect_rows(docs.filter("doc_id = 103").select("text", "n_chars")) == [
        (text, len(text))
    ]
    packed_df = STAGES[-1][1](spark, docs, folder)
    token_ids = np.array(
        [*build_reference_tokenizer(PACKING_VOCABULARY).encode(text).ids, 1], "<u4"
    )
    assert collect_rows(packed_df.filter("doc_id = 103").select("ids_crc32")) == [
        (zlib.crc32(token_ids),)
    ]
    assert_same_rows(
        collect_rows(packed_df.filter("piece = 0").select("doc_id")), expected_ids
    )
    assert validate_and_count_sequences(packed_df, 4096) == -(
        -packed_df.groupBy().sum("length").first()[0] // 4096
    )


def test_pipeline_returns_no_pieces_for_empty_tables(spark, tmp_path):
    pieces_df = run(spark, write_corpus(spark, tmp_path, {}))
    assert pieces_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert pieces_df.count() == 0


@pytest.mark.parametrize(
    "query",
    [queries.simhash_groups, queries.quality_verdicts, queries.benchmark_contamination],
)
def test_query_returns_no_rows_for_empty_corpus(spark, tmp_path, query):
    assert (
        query(
            spark,
            write_corpus(spark, tmp_path, {BENCHMARK: [(1, generate_text(1, 20))]}),
        ).count()
        == 0
    )
