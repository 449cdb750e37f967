"""Tests for toxicity classification. The insults and threats are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from reelworks.llm import queries
from reelworks.llm.toxicity import ChainSettings, ClassifierChain, find_best_threshold
from reelworks.sources.frames import create_local_df
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    build_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def test_downstream_classifier_uses_upstream_predictions(spark):
    rng, rows, labels = random.Random(1), [], []
    insults = [f"dolt{letter}" for letter in "abcdefghijkl"]
    for doc_id in range(900):
        insult, threat = doc_id % 3 == 0, doc_id % 7 == 0
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_random_text(rng, 15, "abc"),
                        rng.choice(insults) * insult,
                        "beware" * threat,
                    ]
                ),
            )
        )
        # Too few documents have a toxic label for that classifier to learn every insult directly.
        labels.append(
            (
                doc_id,
                int(insult),
                int(threat),
                int(insult or threat) if doc_id < 40 else None,
            )
        )
    labels += [
        labels[0],
        (0, 0, 0, 0),
        (None, 1, 1, 1),
        (5000, 1, 1, 1),
        *((9000 + n, 0, 0, None) for n in range(8)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows + build_edge_case_rows()))
    chain = ClassifierChain.fit(
        docs_df, create_local_df(spark, labels, LABEL_SCHEMA), CATEGORIES
    )

    expected = {f"you “{word.upper()}”!": (True, False, True) for word in insults}
    expected |= {
        f"{generate_random_text(rng, 20_000, 'xyz')} Beware.": (False, True, True)
    }
    expected |= dict.fromkeys([None, "", "kind words"], (False, False, False))
    classified = chain.classify(
        with_conflicting_columns(documents(spark, [(None, text) for text in expected]))
    ).collect()
    assert {
        row.text: (row.insult, row.threat, row.toxic) for row in classified
    } == expected
    assert all(
        row.toxic_probability == 0 for row in classified if not row.text
    ) and preserves_conflicting_columns(classified)


def test_downstream_classifier_does_not_rely_on_overfit_predictions(spark):
    rng = random.Random(2)
    rows = [(doc_id, generate_random_text(rng, 40, "abcde")) for doc_id in range(400)]
    random_labels = [(doc_id, *[rng.randint(0, 1)] * 3) for doc_id, _ in rows]
    chain = ClassifierChain.fit(
        documents(spark, rows),
        create_local_df(spark, random_labels, LABEL_SCHEMA),
        CATEGORIES[:2],
    )
    assert abs(chain.links[1].model.input_weights[0]) < 1.5


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    docs_df, labels_df = (
        queries.read_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = ClassifierChain.fit(
        docs_df, labels_df.filter("doc_id % 4 > 0"), ["toxic"], ChainSettings()
    )
    test_df = docs_df.join(
        labels_df.filter("doc_id % 4 = 0").selectExpr("doc_id", "toxic = 1 AS truth"),
        "doc_id",
    )
    confusion_matrix = Counter(
        map(tuple, chain.classify(test_df).select("truth", "toxic").collect())
    )
    assert confusion_matrix[True, True] > 0.85 * (
        confusion_matrix[True, True] + confusion_matrix[True, False]
    )
    assert confusion_matrix[False, True] < 0.01 * confusion_matrix[False, False]


def test_query_classifies_every_document(spark, data_dir):
    classified = queries.flag_toxic_documents(spark, data_dir).collect()
    assert len(classified) == queries.read_table(spark, data_dir).count()
    assert 0.03 < np.mean([row.toxic for row in classified]) < 0.2


@pytest.mark.parametrize(
    ("margins", "truth", "threshold"),
    [
        ([3, 1, -1, -5], [1, 1, 0, 0], 0),
        ([2, 2, 2], [1, 0, 0], np.inf),
        ([1, 2], [0, 0], np.inf),
        ([], [], np.inf),
    ],
)
def test_best_threshold_separates_classes(margins, truth, threshold):
    assert find_best_threshold(np.array(margins, float), np.array(truth)) == threshold


def test_empty_training_set_flags_no_documents(spark):
    chain = ClassifierChain.fit(
        documents(spark, []), create_local_df(spark, [], LABEL_SCHEMA), CATEGORIES
    )
    assert chain.classify(documents(spark, [])).collect() == []
    assert chain.classify(documents(spark, [(1, "text")])).select(
        *CATEGORIES
    ).collect() == [(False,) * 3]
