"""Entry points that take ``(spark, data_dir)`` and run each operator on full tables with its default settings.

The data directory contains ``documents``, ``labels`` and ``embeddings``, each as ``<name>.parquet``. Results contain
counts and checksums instead of texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.llm.columns import split_words
from reelworks.llm.language import LanguageModel
from reelworks.llm.mixing import assign_cyclic_weights, plan_mix
from reelworks.llm.neighbours import find_nearest_neighbours
from reelworks.llm.packing import split_into_chunks, pack
from reelworks.llm.quality import score_quality
from reelworks.llm.repeats import WINDOW_WORDS, remove_duplicate_spans
from reelworks.llm.simhash import find_near_duplicate_groups
from reelworks.llm.token_files import TokenFiles
from reelworks.llm.tokens import Vocabulary
from reelworks.llm.toxicity import ClassifierChain
from reelworks.scratch import new_scratch_path

# DuckDB SQL equivalent of ``remove_repeated_passages``.
REPEATED_PASSAGES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS following FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {WINDOW_WORDS - 1} FOLLOWING)
), judged AS (
    SELECT *, place + {WINDOW_WORDS - 1} <= n_words AND count(*) OVER (PARTITION BY following) > 1 AS repeated FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS {WINDOW_WORDS - 1} PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix sized at 150% of the corpus, cycling source weights 5, 2, 1."""
    docs = read_table(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 2,048 tokens and return each chunk's position."""
    return pack(
        split_into_chunks(read_table(spark, data_dir), Vocabulary.load()).drop("ids")
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    files = TokenFiles.write(
        read_table(spark, data_dir),
        new_scratch_path(spark, "tokens"),
        Vocabulary.load(),
    )
    return files.read_all().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def flag_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag toxic documents with a classifier chain that first predicts spam (``quality == 0`` in the labels)."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (F.col("quality") == 0).alias("spam"), "toxic"
    )
    predictions = ClassifierChain.fit(docs, labels, ["spam", "toxic"]).classify(docs)
    return predictions.select(
        "doc_id", "toxic", "toxic_probability", "spam_probability"
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word spans and return each document's word counts and a digest of the remaining words."""
    digest = F.sha2(F.array_join(split_words(F.col("text")), " "), 256).alias(
        "kept_sha256"
    )
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return remove_duplicate_spans(docs).select("doc_id", "n_words", "n_removed", digest)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, filter flags and probability of being good."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return score_quality(read_table(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "quality"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are flagged ``held_out`` and excluded from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_table(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of every vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
