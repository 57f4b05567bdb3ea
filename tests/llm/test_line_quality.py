import random
import re
from collections import Counter, defaultdict

from cardwarden.llm.line_quality import (
    QualityThresholds,
    drop_boilerplate,
    evaluate_document_quality,
)
from cardwarden.llm.queries import quality_verdicts
from cardwarden.llm.sql import BASE_MEASURES
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    pad_with_conflicting_columns,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_rows,
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def normalised(line):
    return re.sub(r"\d+", "0", " ".join(line.lower().split()))


def compute_reference_verdicts(rows, thresholds):
    """Yield the expected quality verdict and cleaned text for each row."""
    pages_by_host = defaultdict(set)
    for _, text, _, host in rows:
        pages_by_host[host].add(tuple(map(normalised, (text or "").split("\n"))))
    line_counts = {
        host: Counter(line for page in pages for line in set(page))
        for host, pages in pages_by_host.items()
    }
    host_limits = {
        host: min(thresholds.never_allowed, thresholds.host_share * len(pages))
        for host, pages in pages_by_host.items()
    }
    frequent_lines = {
        (host, line)
        for host in pages_by_host
        for line, n in line_counts[host].items()
        if n > thresholds.always_allowed
    }
    boilerplate = {
        line
        for host, line in frequent_lines
        if line_counts[host][line] > host_limits[host]
    }
    for doc_id, text, *_ in rows:
        words, lines = words_of(text or ""), (text or "").split("\n")
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        n_repeated_words = len(
            {
                start + n
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in range(3)
            }
        )
        non_blank_lines = list(filter(words_of, lines))
        page = tuple(map(normalised, lines))
        page_boilerplate = {
            line
            for host, line in frequent_lines
            if line in boilerplate and page in pages_by_host[host]
        }
        removed_lines = [
            line for line in non_blank_lines if normalised(line) in page_boilerplate
        ]
        n_removed_words = len(words_of(" ".join(removed_lines)))
        failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
        n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
        metrics = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(non_blank_lines) - len(set(non_blank_lines)),
        )
        verdict = (
            doc_id,
            *metrics,
            n_repeated_words,
            failed,
            not failed and 100 * n_removed_words <= 70 * len(words),
            len(removed_lines),
            n_removed_words,
        )
        yield verdict, "\n".join(line for line in lines if line not in removed_lines)


def test_verdicts_and_cleaned_texts_match_reference(spark):
    rng = random.Random(9)
    thresholds = QualityThresholds(host_share=0.2, always_allowed=3, never_allowed=12)
    line_templates = [
        generate_text(n, size) + " #{} | " for n, size in enumerate([3, 5, 8, 60, 90])
    ] + ["", " \r"]

    def generate_page(seed):
        lines = [
            rng.choice([str.upper, str.strip, str])(line.format(seed))
            for line in rng.choices(line_templates, k=3)
        ]
        return "\n".join(
            rng.sample([*lines, generate_text(seed, rng.choice([5, 70]))], 4)
        )

    rows = [
        (
            n,
            generate_page(n),
            None,
            rng.choice(["big"] * 6 + ["middle"] * 2 + [None, f"s{n}"]),
        )
        for n in range(100, 220)
    ]
    rows += [(300 + n, generate_text(300, 60), None, "big") for n in range(40)]
    rows += (
        [(*row, None, None) for row in EDGE_CASE_ROWS]
        + [(*row[:3], "elsewhere") for row in rows[:3]]
        + rows[:5]
    )
    verdicts, texts = zip(*compute_reference_verdicts(rows, thresholds))
    assert {verdict[6:8] for verdict in verdicts if verdict[8]} == {
        (True, False),
        (False, False),
        (False, True),
    }
    assert all(verdict[7] for verdict in verdicts if verdict[0] in range(300, 340))

    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        collect_rows(evaluate_document_quality(docs, thresholds)), verdicts
    )
    cleaned_rows = [
        (row[0], text, *row[2:])
        for row, verdict, text in zip(rows, verdicts, texts)
        if verdict[7]
    ]
    assert_same_rows(
        collect_rows(drop_boilerplate(docs, thresholds)),
        pad_with_conflicting_columns(cleaned_rows),
    )


def test_removes_long_line_repeated_on_small_share_of_large_host(spark):
    boilerplate = generate_text("template", 8)
    rare_line = generate_text("rarer", 8)
    short_line = generate_text("phrase", 7)
    # The variant with a non-breaking space has one word fewer and must not cause its page to be counted twice.
    rare_line_variants = rare_line + "\n" + rare_line.replace(" ", "\xa0", 1)
    footers = (
        [boilerplate] * 101
        + [rare_line_variants] * 100
        + [short_line] * 101
        + [""] * 11_698
    )
    rows = [
        (n, f"{generate_text(n, 50)}\n{footer}", None, "large")
        for n, footer in enumerate(footers)
    ]
    cleaned_rows = [(n, text.removesuffix(f"\n{boilerplate}")) for n, text, *_ in rows]
    assert_same_rows(
        collect_rows(drop_boilerplate(documents(spark, rows)).select("doc_id", "text")),
        cleaned_rows,
    )


def test_base_metrics_match_reference_sql(spark, sample_dir):
    metrics_df = quality_verdicts(spark, sample_dir).drop(
        "kept", "n_removed_lines", "n_removed_words"
    )
    assert assert_matches_sql(metrics_df, connect(sample_dir), BASE_MEASURES) > 0
