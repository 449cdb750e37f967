"""The feature space and movie encoding shared by training and scoring."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelworks.functions.rules import is_trainable
from reelworks.ml.scaling import (
    FIXED_SCALING,
    NUMERIC_FEATURES,
    Scaling,
    fit_scaling,
    load_scaling,
    numeric_features,
    save_scaling,
)
from reelworks.ml.top_ids import top_link_ids
from reelworks.parallel import run_parallel
from reelworks.schema import LINKS
from reelworks.sources.folder import Folder
from reelworks.sources.frames import create_local_df

_FILE_NAME = "vocabulary.json"
_FLOAT32_MAX = "3.4028234E38"
# Clamp the numeric features in ``code`` to finite floats. The lambda also disables whole-stage code generation for
# projections with hundreds of indicators, where the generated method would be too large to compile.
_NUMERIC_FEATURES_SQL = f"""transform(array({", ".join(f"code.{name}" for name in NUMERIC_FEATURES)}),
    x -> float(greatest(least(x, {_FLOAT32_MAX}), -{_FLOAT32_MAX})))"""


@dataclass(frozen=True)
class FeatureSpace:
    """Feature layout: five numeric features, followed by an indicator for each language and each top link id.

    Its size does not grow with the catalogue, so it is kept in memory and saved alongside each model.
    The encoding methods take rows of the movies table and the union of the link tables.
    """

    scaling: Scaling
    languages: list[str]
    link_ids: dict[str, list[int]]
    encodes_empty_language: bool = True

    @classmethod
    def fit(cls, movies: DataFrame, links: DataFrame) -> FeatureSpace:
        """Fit the feature space on the trainable rows of ``movies``."""
        scaling, languages, top_ids = run_parallel(
            movies.sparkSession,
            lambda: fit_scaling(movies),
            lambda: _collect_languages(movies.filter(is_trainable())),
            lambda: top_link_ids(movies, links).collect(),
        )
        link_ids = {
            link.kind: sorted(row.id for row in top_ids if row.kind == link.id_column)
            for link in LINKS
        }
        return cls(scaling, languages, link_ids)

    @classmethod
    def load(cls, folder: Folder) -> FeatureSpace:
        vocabulary = json.loads(folder.read_text(_FILE_NAME))
        return cls(
            load_scaling(folder), vocabulary["languages"], vocabulary["link_ids"]
        )

    def save(self, folder: Folder) -> None:
        save_scaling(self.scaling, folder)
        vocabulary = {
            "names": self.names,
            "languages": self.languages,
            "link_ids": self.link_ids,
        }
        folder.publish_text(_FILE_NAME, json.dumps(vocabulary, indent=2))

    def with_fixed_scaling(self) -> FeatureSpace:
        """Return a copy with the scoring defaults: fixed scaling, and an empty language treated as unknown."""
        return replace(self, scaling=FIXED_SCALING, encodes_empty_language=False)

    @property
    def names(self) -> list[str]:
        """The feature names in vector order."""
        link_names = (
            f"{link.id_column}_{ref_id}"
            for link in LINKS
            for ref_id in self.link_ids[link.kind]
        )
        return [
            *NUMERIC_FEATURES,
            *(f"lang_{language}" for language in self.languages),
            *link_names,
        ]

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark, enumerate(self.names), "position int, feature string"
        )

    def link_indicators(self, movies: DataFrame, links: DataFrame) -> DataFrame:
        """Return distinct ``movie_id`` and ``feature`` pairs for the movies' in-vocabulary links."""
        features = self._listed(links).selectExpr(
            "movie_id", "kind || '_id_' || ref_id AS feature"
        )
        return features.distinct().join(movies, "movie_id", "left_semi")

    def long_form(self, movies: DataFrame, links: DataFrame) -> DataFrame:
        """Return ``movie_id``, ``feature`` and ``value`` rows for the five numeric features and nonzero indicators."""
        numeric = movies.select("movie_id", *numeric_features(self.scaling))
        indicators = self._language_features(movies).union(
            self.link_indicators(movies, links)
        )
        return numeric.unpivot("movie_id", None, "feature", "value").union(
            indicators.withColumn("value", F.lit(1.0))
        )

    def with_codes(self, movies: DataFrame, links: DataFrame) -> DataFrame:
        """Add ``code``, a struct of the numeric features, the language index and one bitmask of ids per link kind.

        It is a twentieth the size of the vector that ``decode`` produces, so it is stored and shuffled instead.
        """
        bitmask_exprs = (
            f"bit_or(shiftleft(1L, int(array_position(array({_bigint_literals(ids)}), ref_id)) - 1))"
            f" FILTER (WHERE kind = '{kind}') AS {kind}_bits"
            for kind, ids in self.link_ids.items()
        )
        bitmasks = (
            self._listed(links).groupBy("movie_id").agg(*map(F.expr, bitmask_exprs))
        )
        language_index = (
            F.array_position(_string_array(self.languages), self._language()) - 1
        )
        code = F.struct(
            *numeric_features(self.scaling),
            F.coalesce(language_index, F.lit(-1)).cast("int").alias("language_no"),
            *(
                F.expr(f"coalesce({kind}_bits, 0) AS {kind}_bits")
                for kind in self.link_ids
            ),
        )
        # The sort-merge join's shuffle also gives the expensive downstream work more parallelism than a scan would.
        return movies.join(bitmasks.hint("merge"), "movie_id", "left").select(
            *movies.columns, code.alias("code")
        )

    def decode(self) -> Column:
        """Return a ``features`` column that expands ``code`` into a dense array of finite 32-bit floats."""
        language_flags = f"transform(array_repeat(0, {len(self.languages)}), (_, n) -> float(code.language_no = n))"
        link_flags = (
            f"float(getbit(code.{link.kind}_bits, {bit}))"
            for link in LINKS
            for bit in range(len(self.link_ids[link.kind]))
        )
        return F.expr(
            f"concat({_NUMERIC_FEATURES_SQL}, {language_flags}, array({', '.join(link_flags)})) AS features"
        )

    def indicators(self) -> Column:
        """Return an ``indicators`` column naming the language and link features set in ``code``, in vector order."""
        languages = _string_array([f"lang_{language}" for language in self.languages])
        link_names = (
            F.expr(
                f"""transform(filter(array({_bigint_literals(self.link_ids[link.kind])}),
                (_, bit) -> getbit(code.{link.kind}_bits, bit) = 1), id -> '{link.id_column}_' || id)"""
            )
            for link in LINKS
            if self.link_ids[link.kind]
        )
        return F.concat(
            F.array_compact(F.array(F.get(languages, "code.language_no"))), *link_names
        ).alias("indicators")

    def assemble(self, encoded: DataFrame) -> DataFrame:
        """Add ``features``, the values of ``decode`` as a sparse Spark ML vector, so unset languages take no space."""
        indicator_names = self.names[len(NUMERIC_FEATURES) :]
        if not indicator_names:
            return encoded.withColumn(
                "features", array_to_vector(F.expr(_NUMERIC_FEATURES_SQL))
            )
        size_metadata = {"ml_attr": {"num_attrs": len(NUMERIC_FEATURES)}}
        numeric_vector = array_to_vector(F.expr(_NUMERIC_FEATURES_SQL)).alias(
            "_numbers", metadata=size_metadata
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            indicator_names, "_names", "_flags", binary=True
        )
        vectorized = vectorizer.transform(
            encoded.select("*", numeric_vector, self.indicators().alias("_names"))
        )
        assembled = VectorAssembler(
            inputCols=["_numbers", "_flags"], outputCol="features"
        ).transform(vectorized)
        return assembled.select(
            *encoded.columns, F.col("features").alias("features", metadata={})
        )

    def with_vectors(self, movies: DataFrame, links: DataFrame) -> DataFrame:
        return self.with_codes(movies, links).select(*movies.columns, self.decode())

    def wide_form(self, movies: DataFrame, links: DataFrame) -> DataFrame:
        """Return ``movie_id`` and one float column per feature.

        Column names are case-insensitive in Spark and most databases. When features differ only in case, such as
        ``lang_EN`` and ``lang_en``, the names that are not lowercase get their position as a suffix.
        """
        lowercase_names = [name.lower() for name in self.names]
        columns = [
            (
                f"{name}_{position}"
                if name != name.lower() and lowercase_names.count(name.lower()) > 1
                else name
            )
            for position, name in enumerate(self.names)
        ]
        values = (f"features[{position}]" for position in range(len(columns)))
        return (
            self.with_vectors(movies, links)
            .selectExpr("movie_id", *values)
            .toDF("movie_id", *columns)
        )

    def usage(self, movies: DataFrame, links: DataFrame) -> DataFrame:
        """Return the vocabulary with the number of ``movies`` that have each feature."""
        counts = (
            self.long_form(movies, links)
            .groupBy("feature")
            .agg(F.count("*").alias("movies"))
        )
        vocabulary_counts = self.vocabulary(movies.sparkSession).join(
            counts, "feature", "left"
        )
        return vocabulary_counts.select("position", "feature", "movies").fillna(0)

    def _language(self) -> Column:
        return F.expr(
            "original_language"
            if self.encodes_empty_language
            else "nullif(original_language, '')"
        )

    def _language_features(self, movies: DataFrame) -> DataFrame:
        in_vocab_movies = movies.filter(self._language().isin(self.languages))
        return in_vocab_movies.selectExpr(
            "movie_id", "'lang_' || original_language AS feature"
        )

    def _listed(self, links: DataFrame) -> DataFrame:
        # Literal IN lists are pushed down to the Parquet scans, dropping out-of-vocabulary links before any shuffle.
        predicates = (
            f"kind = '{kind}' AND ref_id IN ({_bigint_literals(ids)})"
            for kind, ids in self.link_ids.items()
            if ids
        )
        return links.filter(" OR ".join(predicates) or "false")


def _bigint_literals(ids: list[int]) -> str:
    return ", ".join(f"{ref_id}L" for ref_id in ids)


def _string_array(values: list[str]) -> Column:
    return F.lit(values).cast("array<string>")


def _collect_languages(movies: DataFrame) -> list[str]:
    return sorted(
        language
        for (language,) in movies.select("original_language")
        .dropna()
        .distinct()
        .collect()
    )
