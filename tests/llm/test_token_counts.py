from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cardwarden.llm.encoding import resolve_tokenizer_path
from cardwarden.llm.queries import BYTE_VOCABULARY
from cardwarden.llm.token_counts import (
    UNKNOWN,
    PieceAutomaton,
    count_tokens,
    parse_wordpiece_vocab,
    read_pieces,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows


def count_tokens_greedy(word, pieces):
    remaining, count, max_piece_length = b" " + word, 0, 130
    while remaining:
        match_length = next(
            (
                length
                for length in range(min(len(remaining), max_piece_length), 0, -1)
                if remaining[:length] in pieces
            ),
            0,
        )
        if not match_length:
            return UNKNOWN
        remaining, count = remaining[match_length:], count + 1
    return count


@settings(max_examples=500, deadline=None)
@given(
    st.sets(st.from_regex(r"(##)?[abé]{1,4}", fullmatch=True), max_size=14),
    st.text("abé", min_size=1, max_size=12),
)
def test_automaton_count_equals_greedy_longest_match(vocab, word):
    pieces = set(parse_wordpiece_vocab(vocab))
    assert PieceAutomaton(pieces).count(word.encode()) == count_tokens_greedy(
        word.encode(), pieces
    )


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    vocab = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz", "z"]
    tokenizer = Tokenizer(
        models.WordPiece({token: token_id for token_id, token in enumerate(vocab)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "pieces.json"))
    text = "abcdz abcd abcdx q z abcdy"
    counts_df = count_tokens(
        documents(spark, [(1, text)]), read_pieces(str(tmp_path / "pieces.json"))
    )
    assert collect_rows(counts_df) == [(1, 6, len(tokenizer.encode(text)), 2)]


def test_handles_edge_cases_and_empty_input(spark):
    pieces = set(read_pieces(resolve_tokenizer_path(BYTE_VOCABULARY)))
    doc_words = [
        (doc_id, (text or "").encode().split()) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (
            doc_id,
            len(words),
            sum(count_tokens_greedy(word, pieces) for word in words),
            0,
        )
        for doc_id, words in doc_words
    ]
    assert_same_rows(
        collect_rows(
            count_tokens(
                with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), pieces
            )
        ),
        expected,
    )
    assert count_tokens(documents(spark, []), [b" a"]).count() == 0
