import numpy as np
import pytest

from cardwarden.llm.corpus import DOCUMENTS
from cardwarden.llm.language import (
    fit_mixture,
    identify_languages,
    train_language_model,
    select_languages,
)
from cardwarden.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": ("ka", "to", "mer", "un"),
    "bb": ("eau", "qui", "lé", "ent"),
    "cc": ("ще", "ко", "ли", "ва"),
}


def generate_language_text(lang, n_words, seed=0):
    return generate_text(seed, n_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(lang, 200, n), lang)
        for n in range(1, 9)
        for lang in SYLLABLES
    ]
    rows += [
        (None, None, "aa"),
        (1, "text without a language"),
        (2, "123", "no letters"),
    ]
    return train_language_model(with_conflicting_columns(documents(spark, rows)))


def test_em_log_likelihood_matches_grid_search():
    likelihoods = np.random.default_rng(3).random((400, 2)) ** [2, 3]
    max_log_likelihood = max(
        np.log(likelihoods @ [share, 1 - share]).sum()
        for share in np.linspace(0, 1, 1001)
    )
    assert fit_mixture(likelihoods)[1] == pytest.approx(max_log_likelihood, abs=0.1)


def test_tie_selects_first_language_with_half_confidence():
    selected, _, confidence = select_languages(np.ones((5, 2)), penalty=4)
    assert (selected, confidence) == ([0], 0.5)


def test_estimates_language_shares_and_ignores_single_loanword(spark, model):
    texts = [
        f"{generate_language_text('cc', 30)}\n{generate_language_text('bb', 70).upper()}",
        f"{generate_language_text('aa', 200)} {generate_language_text('cc', 1)}",
        f"{generate_language_text('aa', 20_000)} {generate_language_text('bb', 30_000)} {generate_language_text('cc', 50_000)}",
    ]
    predictions = sorted(
        identify_languages(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert model.languages == list(SYLLABLES) and [
        row.lang_pred for row in predictions
    ] == ["bb", "aa", "cc"]
    expected = [{"bb": 0.7, "cc": 0.3}, {"aa": 1}, {"aa": 0.2, "bb": 0.3, "cc": 0.5}]
    assert [row.shares for row in predictions] == [
        pytest.approx(shares, abs=0.01) for shares in expected
    ]


def test_handles_edge_cases_empty_input_and_empty_model(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (30, "12 + ́ …")])
    )
    actual = collect_rows(
        identify_languages(docs, model).selectExpr(
            "doc_id", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
        )
    )
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")), True)
        for doc_id, text in [*EDGE_CASE_ROWS, (30, "")]
    ]
    assert_same_rows(actual, expected)
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, model).count() == 0
    assert {
        row[1:3]
        for row in collect_rows(
            identify_languages(docs, train_language_model(empty_df))
        )
    } == {("und", 0.0)}


def test_held_out_accuracy(spark, sample_dir):
    held_out_df = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(DOCUMENTS.read(spark, sample_dir), "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
