"""Tests for document quality scoring. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from reelworks.llm import queries
from reelworks.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from reelworks.llm.quality import score_quality, measure
from tests.llm.corpus import (
    documents,
    build_edge_case_rows,
    generate_random_text,
    sort_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import get_query_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_counts(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    n_repeated = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "#|", "😀", " ", " ", "\n", "\r\n", "\t", "\xa0"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 80)))) for n in range(150)
    ]
    rows += [
        (200 + n, " ".join(rng.choices("ab", k=n))) for n in range(60)
    ] + build_edge_case_rows()
    scored_df = score_quality(with_conflicting_columns(documents(spark, rows)))
    assert sort_rows(scored_df.select(*BASE_COLUMNS).collect()) == sort_rows(
        expected_counts(*row) for row in rows
    )
    assert scored_df.filter(
        "base_failed AND kept OR quality NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_estimates_accuracies_without_ground_truth():
    rng, counts = random.Random(2), Counter()
    on_good = [0.99, 0.95, 0.9, 0.97, 0.6]
    on_bad = [0.9, 0.7, 0.8, 0.6, 0.4]
    for _ in range(20_000):
        label, accuracies = (GOOD, on_good) if rng.random() < 0.7 else (BAD, on_bad)
        votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        counts[tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)] += 1
    model = LabelModel.fit(counts, 5)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good + model.accuracy_on_bad == pytest.approx(
        on_good + on_bad, abs=0.06
    )


def test_tolerates_one_failed_rule_but_rejects_low_quality_documents(spark):
    rng = random.Random(3)
    clean = [
        (n, f"{generate_random_text(rng, 40)}.\n{generate_random_text(rng, 40)}.")
        for n in range(100)
    ]
    unpunctuated = (
        100,
        f"{generate_random_text(rng, 40)}\n{generate_random_text(rng, 40)}",
    )
    noisy = [
        (
            200 + n,
            generate_random_text(rng, 60).replace(" ", " | " if n % 2 else "### "),
        )
        for n in range(20)
    ]
    scored = {
        row.doc_id: row
        for row in score_quality(
            documents(spark, [*clean, unpunctuated, *noisy])
        ).collect()
    }
    assert BAD in scored[100].votes and {
        doc_id for doc_id, row in scored.items() if row.kept
    } == set(range(101))
    assert (
        score_quality(documents(spark, [*clean, unpunctuated]))
        .filter("NOT kept")
        .isEmpty()
    )


def test_quality_filter_agrees_with_held_out_labels(spark, data_dir):
    labels_df = queries.read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    joined_df = (
        queries.score_document_quality(spark, data_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(map(tuple, joined_df.select("good", "kept").collect()))
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]


def test_measure_uses_no_python_udf_or_shuffle(spark, data_dir):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_query_plan(measure(queries.read_table(spark, data_dir))),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).collect() == []
