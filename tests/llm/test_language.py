import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelworks.llm import queries
from reelworks.llm.language import (
    LanguageModel,
    LanguageSettings,
    filter_by_language_score,
)
from reelworks.llm.sampling import bounded_sample
from reelworks.llm.string_kernel import Landmarks, Spectra
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    build_edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)

# Three synthetic languages with overlapping alphabets.
ALPHABETS = {"en": "abcdefghijklmnop", "fr": "ijklmnopqrsté", "ru": "абвгдежзop"}


def test_kernel_counts_distinct_shared_ngrams_of_every_length():
    texts = ["Abab abab", "ba", "é😀 ab", "x"]
    ngram_sets = [
        {f" {t.lower()} "[i : i + n] for n in (1, 2, 3) for i in range(len(t) + 3 - n)}
        for t in texts
    ]
    expected = np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets[:3]]
            for a in ngram_sets
        ]
    )
    (spectra,) = Spectra.blocks(pa.array(texts), 3)
    landmarks = Landmarks.of(
        [spectra.grams[present] for present in spectra.present[:3]]
    )
    assert landmarks.kernel(spectra) == pytest.approx(expected)
    assert landmarks.own_kernel() == pytest.approx(expected[:3])

    coefficients, (vectors, vocab_indices) = np.arange(6.0).reshape(
        3, 2
    ), spectra.known(landmarks.vocabulary)
    assert vectors @ landmarks.gram_weights(coefficients)[
        vocab_indices
    ] == pytest.approx(expected @ coefficients)


def test_long_text_preserves_ngrams_across_block_boundaries():
    text = "a" * (2**17 - 2) + "xyz"
    (long_spectra,), (short_spectra,) = (
        Spectra.blocks(pa.array([sample]), 4) for sample in (text, text[-10:])
    )
    assert long_spectra.grams.tolist() == short_spectra.grams.tolist()


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    input_df = spark.range(5000).selectExpr(
        "if(id < 2000, 0, id) AS value", "if(id < 4800, 'common', 'rare') AS kind"
    )
    first, second = (
        sorted(bounded_sample(df, 200, "kind").collect())
        for df in (input_df, input_df.repartition(3))
    )
    assert first == second and len(set(first)) == len(first) <= 200
    assert 70 < sum(row.kind == "rare" for row in first) < 130


def test_identify_uses_full_text_and_returns_undetermined_without_letters(spark):
    rng = random.Random(1)
    training_rows = [
        (n, generate_random_text(rng, 30, ALPHABETS[lang]), lang)
        for n, lang in enumerate(["en"] * 200 + ["fr", "ru"] * 15)
    ]
    model = LanguageModel.fit(
        documents(spark, training_rows + build_edge_case_rows()),
        LanguageSettings(90, landmarks=30),
    )
    expected = {
        generate_random_text(rng, 10, alphabet): lang
        for lang, alphabet in ALPHABETS.items()
    }
    expected |= {
        f"{generate_random_text(rng, 100)} {generate_random_text(rng, 20_000, ALPHABETS['fr'])}": "fr"
    }
    expected |= dict.fromkeys([None, "", "12 !? 😀"], "und")
    docs = with_conflicting_columns(
        documents(spark, [(None, text, "wrong") for text in [*expected] * 2])
    )

    predictions = model.identify(docs.withColumn("score", F.lit("replaced"))).collect()

    assert len(predictions) == 2 * len(expected) and preserves_conflicting_columns(
        predictions
    )
    assert {row.text: row.lang_pred for row in predictions} == expected
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )
    assert (
        filter_by_language_score(docs, model).columns == docs.columns
        and filter_by_language_score(docs, model).count() == 8
    )
    assert filter_by_language_score(
        documents(spark, [(1, generate_random_text(rng, 100, "αβγδεζηθ"))]), model
    ).isEmpty()


def test_held_out_documents_are_identified_without_label_leakage(
    spark, data_dir, tmp_path
):
    docs = queries.read_table(spark, data_dir)
    true_labels = dict(docs.select("doc_id", "lang").collect())
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_label = F.when(F.col("doc_id").isin(held_out_ids), "leaked").otherwise(
        F.col("lang")
    )
    docs.withColumn("lang", masked_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.identify_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in result if row.held_out} == held_out_ids and len(
        result
    ) == len(true_labels)
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out]
        )
        > 0.98
    )


def test_model_without_training_data_predicts_undetermined(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert model.identify(documents(spark, [])).collect() == []
    assert model.identify(documents(spark, [(1, "word")])).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
    assert filter_by_language_score(
        documents(spark, [(1, "word"), (2, "?")]), model
    ).select("doc_id").collect() == [(1,)]
