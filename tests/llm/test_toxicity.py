"""Toxicity scoring and lexicon learning tests. All insults and their obfuscated forms are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwarden.llm.corpus import LABELS
from cardwarden.llm.lexicon_learning import learn_lexicon
from cardwarden.llm.queries import toxicity_scores
from cardwarden.llm.toxicity import Lexicon, LexiconMatcher, drop_toxic, score_toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    pad_with_conflicting_columns,
    generate_text,
    create_df,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("you IDIOT!!", 1),
        ("1d10ts, $tup!d m0r0n$$$", 3),
        ("іdіоt ｍｏｒｏｎ st​up̶id", 3),
        ("kill,\n yourself", 1),
        ("an oxymoron about stupidity", 0),
        ("an idiot-proof plan", 0),
        ("idiot proof, you idiot", 1),
    ],
)
def test_matcher_handles_obfuscation_word_boundaries_and_exceptions(text, weight):
    assert LexiconMatcher(Lexicon()).measure(text)[0] == weight


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "ab", "abc", "b", "c"]), max_size=12))
def test_automaton_weight_matches_brute_force_search(words):
    lexicon = Lexicon(
        {"ab*": 0.5, "abc": 2.0, "a b": 4.0, "b": 8.0}, exceptions=("b c", "c ab")
    )

    def weight_at(index):
        word = words[index]
        bigrams = (
            " ".join(words[max(index - 1, 0) : index + 1]),
            " ".join(words[index : index + 2]),
        )
        match_weights = [
            0.5 * word.startswith("ab"),
            lexicon.weights.get(word, 0),
            lexicon.weights.get(bigrams[1], 0),
        ]
        return 0 if set(bigrams) & set(lexicon.exceptions) else max(match_weights)

    assert LexiconMatcher(lexicon).measure(" ".join(words)) == (
        sum(map(weight_at, range(len(words)))),
        len(words),
    )


def test_score_accounts_for_document_length_and_edge_cases_are_not_flagged(spark):
    toxic = [
        (20, "what an idiot"),
        (None, "idiot"),
        (21, generate_text(1, 5000) + " moron" * 100),
    ]
    clean = [*EDGE_CASE_ROWS, (22, generate_text(1, 5000) + " moron")]
    docs = with_conflicting_columns(documents(spark, toxic + clean))
    scored_rows = collect_rows(score_toxicity(docs, Lexicon()))
    assert_same_rows(
        [row[::2] for row in scored_rows],
        [(row[0], int(row in toxic)) for row in toxic + clean],
    )
    assert (
        sum(score == 0 for _, score, _ in scored_rows) == len(EDGE_CASE_ROWS)
        and max(row[1] for row in scored_rows) <= 1
    )
    assert_same_rows(
        collect_rows(drop_toxic(docs, Lexicon())), pad_with_conflicting_columns(clean)
    )
    assert drop_toxic(docs, Lexicon({}, ())).count() == len(toxic + clean)
    assert score_toxicity(documents(spark, []), Lexicon()).count() == 0


def test_learns_toxic_stem_but_not_other_words_in_near_duplicates(spark):
    toxic = [
        f"{generate_text(n, 40)} grob{generate_text(n, 1)} grob{generate_text(-n - 1, 1)}"
        for n in range(40)
    ]
    toxic += [f"{generate_text(0, 200)} quaxxy grobka grobto {n}" for n in range(30)]
    texts = toxic + [generate_text(n, 40) for n in range(100, 400)] + [None]
    labels = [(n, None, int(n < len(toxic))) for n in range(len(texts))] + [
        (None, 1, 1),
        (80, 1, None),
        (81, 1, 1),
    ]
    lexicon = learn_lexicon(
        documents(spark, list(enumerate(texts))), create_df(spark, LABELS.ddl, labels)
    )
    unseen_df = documents(
        spark,
        [
            (1, f"{generate_text(999, 40)} grobxyz gr0bzyx"),
            (2, f"{generate_text(999, 40)} quaxxy quaxxy"),
        ],
    )
    assert sorted(collect_rows(score_toxicity(unseen_df, lexicon).drop("score"))) == [
        (1, 1),
        (2, 0),
    ]


def train_matcher(spark, toxic, clean):
    labels_df = create_df(
        spark,
        LABELS.ddl,
        [(n, None, int(n < len(toxic))) for n in range(len(toxic + clean))],
    )
    return LexiconMatcher(
        learn_lexicon(documents(spark, list(enumerate(toxic + clean))), labels_df)
    )


def test_learned_word_does_not_match_other_words_with_same_prefix(spark):
    toxic = [f"{generate_text(n, 40)} quaxxless" for n in range(40)]
    matcher = train_matcher(
        spark, toxic, [generate_text(n, 40) for n in range(100, 400)]
    )
    assert matcher.measure("quaxxless")[0] > 0.5
    assert matcher.measure("quax quaxx quaxxy quaxxlet")[0] == 0


def test_learns_stem_repeated_in_toxic_texts_despite_appearing_in_as_many_clean_texts(
    spark,
):
    toxic = [
        f"{generate_text(n, 40)} "
        + " ".join(f"zyx{letter}{suffix}" for suffix in "aeo")
        for n, letter in enumerate("bcdfgh")
    ]
    clean = [
        f"{generate_text(n, 40)} zyx{letter}" for n, letter in enumerate("mnprst", 50)
    ]
    clean += [generate_text(n, 40) for n in range(100, 142)]
    assert train_matcher(spark, toxic, clean).measure("zyxwu")[0] > 0


def test_returns_default_lexicon_without_labels(spark):
    assert (
        learn_lexicon(
            documents(spark, EDGE_CASE_ROWS), create_df(spark, LABELS.ddl, [])
        )
        == Lexicon()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_held_out_precision_and_recall(spark, request, tables):
    folder = request.getfixturevalue(tables)
    held_out_df = (
        toxicity_scores(spark, folder)
        .filter("held_out")
        .join(LABELS.read(spark, folder), "doc_id")
    )
    true_positives, n_flagged, n_toxic = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives / n_flagged > 0.9 and true_positives / n_toxic > 0.9
