import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelworks.llm import queries
from reelworks.llm.hamming_trie import find_pairs_within_distance
from reelworks.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from reelworks.sources.frames import create_local_df
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    build_edge_case_rows,
    generate_random_text,
    sort_rows,
    with_conflicting_columns,
    split_words,
)


def expected_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def expected_groups(keys):
    """Map each key to its connected component, linking keys within a Hamming distance of 3."""
    groups = {key: frozenset([key]) for key in keys}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 3:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def expected_components(rows):
    keys = [expected_fingerprint(row[1]) for row in rows]
    groups, min_doc_ids = expected_groups(keys), {}
    for doc_id, key in sorted(
        (row[0], key) for row, key in zip(rows, keys, strict=True) if row[0] is not None
    ):
        min_doc_ids.setdefault(groups[key], doc_id)
    return [
        (row[0], key, min_doc_ids.get(groups[key]))
        for row, key in zip(rows, keys, strict=True)
    ]


@pytest.fixture(scope="module")
def keys():
    """Generate random keys, a dense cluster, and a long chain that flips 3 (occasionally 4) bits per step."""
    rng = random.Random(1)

    def flip_random_bits(key, n_bits):
        return key ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    chain = [2**64 - 1]
    for step in range(100):
        chain.append(flip_random_bits(chain[-1], 3 if step % 30 else 4))
    cluster = [flip_random_bits(0, rng.randint(0, 5)) for _ in range(300)]
    return sorted({*chain, *cluster, *(rng.getrandbits(64) for _ in range(300))})


@pytest.mark.parametrize("budget", [0, 3, 7])
def test_trie_self_join_finds_each_pair_within_distance_once(keys, budget):
    batches = find_pairs_within_distance(
        np.array(keys, np.uint64), np.array([0, 1, 200, len(keys)]), budget
    )
    pairs = (
        pair
        for trie in (range(1, 200), range(200, len(keys)))
        for pair in combinations(trie, 2)
    )
    expected = [
        (left, right)
        for left, right in pairs
        if (keys[left] ^ keys[right]).bit_count() <= budget
    ]
    assert (
        sorted(pair for batch in batches for pair in zip(*batch, strict=True))
        == expected
    )


def test_splitting_oversized_tries_preserves_connected_components(
    spark, keys, no_broadcasts
):
    signed_df = create_local_df(
        spark,
        zip(np.array(keys, np.uint64).view(np.int64).tolist()),
        "fingerprint bigint",
    )
    actual = {}
    for key, component in link_fingerprints(signed_df, 3, max_trie_keys=100).collect():
        actual.setdefault(component, set()).add(key % 2**64)
    assert set(map(frozenset, actual.values())) == {
        group for group in expected_groups(keys).values() if len(group) > 1
    }


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(2)
    base_text = generate_random_text(rng, 600)
    duplicate_text = generate_random_text(rng, 20)
    rows = [
        (
            n,
            (
                f"{base_text} {generate_random_text(rng, n % 15)}".upper()
                if n % 2
                else duplicate_text
            ),
        )
        for n in range(-5, 60)
    ]
    rows += [*build_edge_case_rows(), (None, duplicate_text)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    expected = expected_components(rows)

    actual = find_near_duplicate_groups(docs_df).collect()
    deduped = drop_near_duplicates(docs_df).collect()

    assert sort_rows(
        (doc_id, key % 2**64, component) for doc_id, key, component in actual
    ) == sort_rows(expected)
    groups = expected_groups([key for _, key, _ in expected])
    representatives = {(groups[key], component) for _, key, component in expected}
    assert {
        (groups[expected_fingerprint(row.text)], row.doc_id) for row in deduped
    } == representatives and len(deduped) == len(representatives)
    assert (
        preserves_conflicting_columns(deduped)
        and list(deduped[0].asDict()) == docs_df.columns
    )


def test_query_returns_hex_fingerprints(spark, data_dir):
    expected = expected_components(
        queries.read_table(spark, data_dir).select("doc_id", "text").collect()
    )
    actual = queries.group_near_duplicates(spark, data_dir).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{key:016x}", component) for doc_id, key, component in expected
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
