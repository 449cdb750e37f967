import random
from collections import Counter
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from reelworks.llm import queries
from reelworks.llm.arrays import WordSpans
from reelworks.llm.fm_index import SEPARATOR, FMIndex, WaveletTree
from reelworks.llm.passages import Passages
from reelworks.llm.repeats import remove_duplicate_spans
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    build_edge_case_rows,
    generate_random_text,
    sort_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, connect_duckdb


def brute_force_remove_repeats(rows, window):
    texts = [split_words(row[1]) for row in rows]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for row, words, ngrams in zip(rows, texts, doc_ngrams, strict=True):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield row[0], len(words), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def generate_overlapping_texts(rng, window):
    """Generate near-duplicates, shared boilerplate, repeats just below and at the window size, and periodic texts."""
    original = generate_random_text(rng, 4 * window).split()
    phrase = generate_random_text(rng, window - 1)
    texts = [
        " ".join(
            word if rng.random() > 0.5 / window else generate_random_text(rng, 1)
            for word in original
        )
        for _ in range(40)
    ]
    texts += [
        f"{generate_random_text(rng, window)} {phrase}\n{generate_random_text(rng, window)}"
        for _ in range(30)
    ]
    texts += [
        f"{generate_random_text(rng, 3)} {phrase}\t\tend {generate_random_text(rng, 3)}"
        for _ in range(2)
    ]
    texts += [
        f"{generate_random_text(rng, 5)} {f'{generate_random_text(rng, period)} ' * times}"
        for period in (1, 2, 7)
        for times in (window, 150)
    ]
    return [
        *texts,
        "x " * window,
        "y " * (window + 1),
        " ".join(rng.choices("ab", k=300)),
    ]


@pytest.mark.parametrize(
    "symbols",
    [
        [0],
        [3] * 64,
        [0, 1, 2, 3] * 32,
        [9, 0, 0, 4],
        np.random.default_rng(1).zipf(1.5, 700) % 300,
    ],
    ids=["alone", "constant", "even", "gaps in the alphabet", "skewed"],
)
def test_wavelet_tree_ranks_are_exact_and_size_is_within_entropy_bound(symbols):
    symbols = np.array(symbols)
    tree = WaveletTree(symbols)
    counts = np.bincount(symbols)
    query_symbols, positions = np.indices((len(counts), len(symbols) + 1)).reshape(
        2, -1
    )
    expected = [
        np.cumsum([np.sum(symbols < symbol), *(symbols == symbol)])
        for symbol in range(len(counts))
    ]
    assert np.array_equal(
        tree.sorted_rank(query_symbols, positions), np.concatenate(expected)
    )
    assert tree.n_bits <= np.log2(len(symbols) / counts[symbols]).sum() + len(symbols)


def test_matching_statistics_match_brute_force():
    rng = random.Random(1)
    passages = [rng.choices(range(1, 6), k=rng.randint(1, 25)) for _ in range(30)]
    symbols = np.array(
        [symbol for passage in passages for symbol in (*passage, SEPARATOR)]
    )
    duplicate_mask = np.repeat(
        np.arange(30) < 3, [len(passage) + 1 for passage in passages]
    )
    counts = Counter(
        tuple(p[a:b])
        for p in passages + passages[:3]
        for b in range(len(p) + 1)
        for a in range(b)
    )
    query = np.concatenate([symbols, rng.choices(range(1, 6), k=50), [SEPARATOR]])
    ends = np.arange(1, len(query))
    for min_count in (1, 2, 5):
        expected = [
            sum(
                counts[tuple(query[start:end])] >= min_count
                for start in range(end)[-20:]
            )
            for end in ends
        ]
        assert (
            FMIndex(symbols, duplicate_mask)
            .matching_statistics(query, ends, min_count, limit=20)
            .tolist()
            == expected
        )


def test_each_window_is_in_one_passage_and_equal_windows_share_an_anchor():
    texts = generate_overlapping_texts(random.Random(2), 35)
    anchors = {}
    passages = Passages.of(WordSpans.of(pa.array(texts)), 35)
    covered = []
    for text_idx, offset, count, anchor, _ in zip(*astuple(passages), strict=True):
        for i in range(offset, offset + count):
            covered.append((text_idx, i))
            assert (
                anchors.setdefault(tuple(texts[text_idx].split()[i : i + 35]), anchor)
                == anchor
            )
    assert covered == [
        (text_idx, i)
        for text_idx, text in enumerate(texts)
        for i in range(len(text.split()) - 34)
    ]


@pytest.mark.parametrize(
    ("window", "settings"),
    [
        (35, {}),
        (35, {"shard_passages": 20, "crowded_above": 3}),
        (4, {"shard_passages": 50}),
    ],
    ids=["standard", "small shards and crowded anchors", "short window"],
)
def test_duplicate_span_removal_matches_brute_force(
    spark, no_broadcasts, window, settings
):
    rows = [
        *enumerate(generate_overlapping_texts(random.Random(3), window)),
        *build_edge_case_rows(),
    ]
    result = remove_duplicate_spans(
        with_conflicting_columns(documents(spark, rows)), window, **settings
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    )
    assert sort_rows(actual) == sort_rows(
        brute_force_remove_repeats(rows, window)
    ) and preserves_conflicting_columns(result)
    assert {row.text for row in result if not row.removed} <= {row[1] for row in rows}


def test_preserves_whitespace_between_remaining_words(spark):
    docs_df = documents(
        spark,
        enumerate(["keep\n\nx y z  this\tone\n", "x y\nz then", "and  x y z\n", None]),
    )
    assert sorted(
        remove_duplicate_spans(docs_df, window=3)
        .select("doc_id", "text", "removed")
        .collect()
    ) == [
        (0, "keep\n\nthis\tone\n", [(1, 4)]),
        (1, "then", [(0, 3)]),
        (2, "and", [(1, 4)]),
        (3, None, []),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert remove_duplicate_spans(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.remove_repeated_passages(spark, data_dir).toArrow()
    assert_same_rows(result, connect_duckdb(data_dir), queries.REPEATED_PASSAGES_SQL)
