"""Check that sketch-based estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest

from cardwarden.analytics import queries
from cardwarden.analytics.sql import LATEST_CITIES_CTE
from tests.support.compare import collect_rows, fetch_sql_rows


@pytest.fixture(params=["hostile_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(actual, expected, num_exact_columns):
    estimates = {row[:num_exact_columns]: row[num_exact_columns:] for row in actual}
    assert len(estimates) == len(actual) == len(expected)
    for row in expected:
        assert estimates[row[:num_exact_columns]] == pytest.approx(
            row[num_exact_columns:], rel=0.05, abs=3
        )


def test_approx_cards_per_city_day_within_tolerance(spark, data_dir):
    exact_sql = f"""WITH {LATEST_CITIES_CTE}
        SELECT trans_date::date, terminal_city, count(*), count(DISTINCT card_num)
        FROM dwh_fact_transactions LEFT JOIN latest_cities ON terminal = terminal_id
        WHERE trans_date NOT NULL GROUP BY ALL"""
    assert_estimates_close(
        collect_rows(queries.approx_cards_per_city_day(spark, data_dir)),
        fetch_sql_rows(data_dir, exact_sql),
        3,
    )


def test_approx_weekly_active_cards_within_tolerance(spark, data_dir):
    exact_sql = """WITH uses AS (SELECT *, trans_date::date AS day FROM dwh_fact_transactions WHERE card_num NOT NULL)
        SELECT week_end, count(*), count(DISTINCT card_num), count(DISTINCT card_num) FILTER (oper_result = 'REJECT')
        FROM (SELECT DISTINCT day AS week_end FROM uses) JOIN uses ON week_end - day BETWEEN 0 AND 6 GROUP BY ALL"""
    assert_estimates_close(
        collect_rows(queries.approx_weekly_active_cards(spark, data_dir)),
        fetch_sql_rows(data_dir, exact_sql),
        2,
    )


def test_approx_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    exact_sql = "SELECT oper_type, oper_result, list(amt) FROM dwh_fact_transactions WHERE amt NOT NULL GROUP BY ALL"
    amounts_by_group = {
        row[:2]: sorted(row[2]) for row in fetch_sql_rows(data_dir, exact_sql)
    }
    for oper_type, oper_result, row_count, *estimates in collect_rows(
        queries.approx_amount_quantiles(spark, data_dir)
    ):
        amounts = amounts_by_group.pop((oper_type, oper_result))
        assert row_count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(amounts, estimate)
            upper_rank = bisect_right(amounts, estimate)
            assert lower_rank < upper_rank
            assert (
                upper_rank >= (quantile - 0.002) * row_count - 1
                and lower_rank <= (quantile + 0.002) * row_count + 1
            )
    assert not amounts_by_group


@pytest.mark.parametrize(
    ("kind", "column"), [("card", "card_num"), ("terminal", "terminal")]
)
def test_approx_busiest_keys_finds_heavy_hitters(spark, data_dir, kind, column):
    exact_sql = f"SELECT {column}, count(*) FROM dwh_fact_transactions WHERE {column} NOT NULL GROUP BY ALL"
    exact_counts = dict(fetch_sql_rows(data_dir, exact_sql))
    total = sum(exact_counts.values())
    estimated_counts = {
        row[1]: row[2]
        for row in collect_rows(queries.approx_busiest_keys(spark, data_dir))
        if row[0] == kind
    }
    assert estimated_counts and {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert (
            exact_counts[key] >= 0.0025 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


def test_id_bloom_filter_has_no_false_negatives_and_is_smaller_than_raw_ids(
    spark, data_dir
):
    loaded_ids = {
        row[0]
        for row in fetch_sql_rows(
            data_dir, "SELECT trans_id FROM dwh_fact_transactions"
        )
    }
    staged_counts_sql = "SELECT transaction_id, count(*) FROM stg_transactions WHERE transaction_id NOT NULL GROUP BY ALL"
    result_df = queries.approx_known_id_screen(spark, data_dir)
    rows = collect_rows(result_df)

    assert sorted(row[:2] for row in rows) == sorted(
        fetch_sql_rows(data_dir, staged_counts_sql)
    )
    assert all(might_contain for key, _, might_contain in rows if key in loaded_ids)
    false_positive_flags = [
        might_contain for key, _, might_contain in rows if key not in loaded_ids
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5
    filter_files = [
        Path(path.removeprefix("file:"))
        for path in result_df.inputFiles()
        if queries.LOADED_ID_FILTER.name in path
    ]
    assert (
        0
        < sum(path.stat().st_size for path in filter_files)
        < sum(map(len, loaded_ids))
    )
