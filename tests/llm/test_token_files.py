from itertools import accumulate, combinations

import numpy as np
import pytest

from cardwarden.llm.encoding import resolve_tokenizer_path
from cardwarden.llm.queries import BYTE_VOCABULARY
from cardwarden.llm.token_files import (
    read_documents,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.llm.test_encoding import build_reference_tokenizer
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(("end_id", "token_type"), [(0, "<u2"), (70_000, "<u4")])
def test_edge_case_documents_round_trip_in_order_across_part_files(
    spark, tmp_path, settings, end_id, token_type
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    parts = sorted(
        write_token_files(
            docs, str(tmp_path), resolve_tokenizer_path(BYTE_VOCABULARY), end_id
        ).collect()
    )
    # Simulate an orphaned file left by a task attempt on a lost executor.
    (tmp_path / "part-000000-lost.tokens").write_bytes(b"\1")

    stored_rows = sorted(
        collect_rows(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
    )
    doc_ids, starts, sizes, token_ids = zip(*stored_rows)
    tokenizer = build_reference_tokenizer(BYTE_VOCABULARY)
    expected = [
        (doc_id, (*tokenizer.encode(text or "").ids, end_id))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        [(row[0], tuple(np.frombuffer(row[3], "<u4").tolist())) for row in stored_rows],
        expected,
    )
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(starts) == list(accumulate(sizes[:-1], initial=0))

    assert len(parts) > 2 and {part.token_type for part in parts} == {token_type}
    all_tokens = np.concatenate(
        [np.memmap(tmp_path / f"{part.name}.tokens", token_type, "r") for part in parts]
    )
    assert all_tokens.astype("<u4").tobytes() == b"".join(token_ids)
    for part in parts:
        offsets = (
            np.memmap(tmp_path / f"{part.name}.offsets", "<u8", "r")[:-1]
            + part.token_base
        )
        assert tuple(offsets) == starts[part.doc_base : part.doc_base + part.n_docs]


def test_reads_any_document_range_from_part_file(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    [part] = write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        0,
    ).collect()

    def read_range(start, stop):
        return [
            row
            for batch in read_documents(tmp_path.as_uri(), part, start, stop)
            for row in batch.to_pylist()
        ]

    all_rows = read_range(0, len(EDGE_CASE_ROWS))
    assert [row["doc_id"] for row in all_rows] == [
        None,
        None,
        *sorted(row[0] for row in EDGE_CASE_ROWS if row[0] is not None),
    ]
    for start, stop in combinations(range(len(all_rows) + 1), 2):
        assert read_range(start, stop) == all_rows[start:stop]


def test_writes_empty_corpus_and_refuses_to_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        0,
    )
    assert (
        write_token_files(*args).count()
        == read_token_files(spark, str(tmp_path)).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)
