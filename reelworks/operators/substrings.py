"""Bulk substring matching that uses an n-gram index to avoid a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.scratch import materialize_lookup, fits_broadcast, materialize

# Long n-grams keep searches selective on a large corpus. Width 0 handles the empty string, which matches every text.
GRAM_WIDTHS = (0, 1, 2, 3, 4, 6, 8, 12, 16)

_IS_SINGLE_NGRAM = f"size(parts) = 1 AND length(get(parts, 0)) IN {GRAM_WIDTHS}"


class NGramIndex:
    """Inverted index from character n-grams to texts, with per-n-gram totals. Built once and reused across queries.

    Texts have a unique ``text_id``, a ``text`` and a ``weight``, and should be materialized. Searches have ``parts``, a
    non-empty array of strings, and match the texts that contain every part as a literal substring.
    """

    def __init__(self, texts: DataFrame, only_for: DataFrame | None = None):
        """Build the index. If ``only_for`` is given, query only those searches, as other n-grams may be omitted."""
        self._texts = texts
        self._holders = materialize(
            _text_grams(texts)
            if only_for is None
            else _required_text_ngrams(texts, only_for)
        )
        totals = self._holders.groupBy("gram").agg(
            F.count("*").alias("holders"), *_match_aggregates()
        )
        self._totals = materialize(totals) if only_for is None else totals

    def summarize(self, searches: DataFrame) -> DataFrame:
        """Return ``parts``, total ``weight`` and lowest text id (``first_id``) for each distinct search with a match.

        Single n-gram searches, which include the short searches with the most matches, use the n-gram totals directly.
        """
        distinct_searches = searches.select("parts").distinct()
        single_ngram_totals = (
            distinct_searches.filter(_IS_SINGLE_NGRAM)
            .withColumn("gram", F.get("parts", 0))
            .join(self._totals, "gram")
        )
        multi_ngram_totals = (
            self.matches(distinct_searches.filter(f"NOT ({_IS_SINGLE_NGRAM})"))
            .groupBy("parts")
            .agg(*_match_aggregates())
        )
        return single_ngram_totals.select(*multi_ngram_totals.columns).union(
            multi_ngram_totals
        )

    def matches(self, searches: DataFrame) -> DataFrame:
        """Return one row per distinct search and matching text, with ``parts`` and the text's columns.

        A matching text contains every n-gram of every part, so each search is equi-joined on its rarest n-gram and only
        those candidate texts are checked in full. Candidates are not capped, so the result is exact.
        """
        rarest_ngrams = (
            _search_ngrams(searches)
            .join(self._totals, "gram", "left")
            .groupBy("parts")
            .agg(
                F.min_by("gram", "holders").alias("gram"),
                F.every(F.col("holders").isNotNull()).alias("can_match"),
            )
        )
        candidates = self._holders.join(
            materialize_lookup(rarest_ngrams.filter("can_match")), "gram"
        ).select("parts", "text_id")
        return candidates.join(self._texts, "text_id").filter(
            "forall(parts, part -> contains(text, part))"
        )


def _match_aggregates() -> list[Column]:
    return [F.sum("weight").alias("weight"), F.min("text_id").alias("first_id")]


def _required_text_ngrams(texts: DataFrame, searches: DataFrame) -> DataFrame:
    """Return text n-grams of the widths the searches use, filtered to the search n-grams if those can be broadcast."""
    required_ngrams = materialize(_search_ngrams(searches).select("gram").distinct())
    ngrams = _text_grams(
        texts,
        [
            width
            for (width,) in required_ngrams.select(F.length("gram"))
            .distinct()
            .collect()
        ],
    )
    return (
        ngrams.join(F.broadcast(required_ngrams), "gram", "left_semi")
        if fits_broadcast(required_ngrams)
        else ngrams
    )


def _text_grams(texts: DataFrame, widths: Sequence[int] = GRAM_WIDTHS) -> DataFrame:
    width = F.explode(F.lit(list(widths)).cast("array<int>"))
    return _explode_ngrams(texts.withColumn("width", width), "text_id", "weight")


def _search_ngrams(searches: DataFrame) -> DataFrame:
    max_width = f"array_max(filter(array{GRAM_WIDTHS}, width -> width <= length(text)))"
    return _explode_ngrams(
        searches.selectExpr("parts", "explode(parts) AS text").selectExpr(
            "*", f"{max_width} AS width"
        ),
        "parts",
    )


def _explode_ngrams(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each ``text`` into its distinct substrings of length ``width``."""
    start_positions = (
        "explode(sequence(1, if(width = 0, 1, length(text) - width + 1))) AS start"
    )
    return (
        df.filter("width <= length(text)")
        .selectExpr(*keep_cols, "text", "width", start_positions)
        .withColumn("gram", F.expr("substring(text, start, width)"))
        .filter("instr(text, gram) = start")
        .select(*keep_cols, "gram")
    )
