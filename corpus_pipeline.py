"""Pipeline that converts raw documents into packed token sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns. The first stage drops null texts and the second drops duplicate rows. Rows with a null
id, language or source are passed through, and an empty input produces an empty result.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data folder> <new output folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.llm.columns import unwrap_rows, wrap_rows
from reelworks.llm.language import LanguageModel, filter_by_language_score
from reelworks.llm.mixing import assign_cyclic_weights, mix_corpus
from reelworks.llm.packing import assemble, split_into_chunks, pack
from reelworks.llm.queries import read_table
from reelworks.llm.repeats import remove_duplicate_spans
from reelworks.llm.simhash import drop_near_duplicates
from reelworks.llm.tokens import Vocabulary
from reelworks.scratch import (
    new_scratch_path,
    scratch_scope,
    eager_shuffle_cleanup,
    write_table,
)
from reelworks.session import build_session


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts that match no known language."""
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 35-word span and drop documents that become empty as a result."""
    deduplicated_df = remove_duplicate_spans(
        wrap_rows(docs, F.col("doc_id"), F.col("text"))
    )
    return _with_updated_text(
        deduplicated_df.filter("n_removed = 0 OR n_removed < n_words")
    )


def mix_sources_by_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample, downsample and truncate documents to meet each source's target. Copies keep their ``doc_id``."""
    return _with_updated_text(
        mix_corpus(
            wrap_rows(docs, F.col("doc_id"), F.col("text"), F.col("source")),
            assign_cyclic_weights(docs),
        )
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and position in a sequence; ``packing.assemble`` concatenates the chunks."""
    return pack(split_into_chunks(docs, Vocabulary.load()))


STAGES = [
    ("language_id", filter_known_languages),
    ("simhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_substrings),
    ("source_mixing", mix_sources_by_weight),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared folder and reading it back."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark), eager_shuffle_cleanup(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_path)
    return docs


def _with_updated_text(wrapped_df: DataFrame) -> DataFrame:
    """Unwrap the rows with the updated ``text``, recomputing ``n_chars`` for changed texts if the column exists."""
    updates = {"text": F.col("text")}
    row_schema = wrapped_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        updates["n_chars"] = F.when(
            F.col("text") != F.col("row.text"), length
        ).otherwise(F.col("row.n_chars"))
    return unwrap_rows(wrapped_df, **updates)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed token sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a location that does not exist yet")
    args = parser.parse_args()
    assemble(run(build_session(), args.data_dir)).write.parquet(args.output)
