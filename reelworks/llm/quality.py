"""Score document quality with weak supervision, weighting each rule's vote by its estimated accuracy.

No labels are needed, and a document can fail one rule and still pass on the other votes. Text statistics are computed
with built-in functions in one pass without a shuffle. Only the count of each vote pattern is collected to the driver:
at most ``3 ** len(rules)`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.llm.columns import NON_WHITESPACE_PATTERN, bind_once, split_words
from reelworks.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel
from reelworks.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRule:
    """A SQL labeling rule over the ``measure`` columns. Abstains if the value is null or meets neither condition."""

    name: str
    value: str
    good: str
    bad: str

    def vote(self) -> Column:
        is_good, is_bad = (
            F.expr(f"({self.value}) {condition}") for condition in (self.good, self.bad)
        )
        return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


QUALITY_RULES = (
    QualityRule(
        "symbols", "try_divide(n_symbols, n_words)", good="<= 0.05", bad="> 0.1"
    ),
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words)",
        good="BETWEEN 4 AND 7",
        bad="NOT BETWEEN 3 AND 10",
    ),
    QualityRule(
        "plain_words", "try_divide(n_plain_words, n_words)", good=">= 0.85", bad="< 0.7"
    ),
    QualityRule(
        "punctuation",
        "try_divide(n_punctuation, word_chars)",
        good="<= 0.07",
        bad="> 0.1",
    ),
    QualityRule(
        "capitals", "try_divide(n_capitals, word_chars)", good="<= 0.15", bad="> 0.4"
    ),
    QualityRule(
        "repeated_lines",
        "try_divide(n_dup_lines, n_lines - 1)",
        good="<= 0.1",
        bad="> 0.4",
    ),
    QualityRule(
        "repeated_phrases",
        "try_divide(n_repeat_words, n_words)",
        good="<= 0.05",
        bad="> 0.3",
    ),
    QualityRule(
        "echoes", "try_divide(n_echo_words, n_words)", good="<= 0.1", bad="> 0.25"
    ),
    QualityRule(
        "variety",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        good=">= 0.92",
        bad="< 0.8",
    ),
    QualityRule(
        "finished_lines",
        "try_divide(n_finished_lines, n_lines)",
        good=">= 0.9",
        bad="< 0.3",
    ),
)


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and text statistics for each document. All counts are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (code points in words)
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_punctuation`` (neither letter nor digit) and ``n_capitals``
    - ``n_plain_words``: alphabetic words, allowing one leading, one internal and one trailing non-letter
    - ``n_echo_words``: words equal to either of the two preceding words
    - ``n_repeat_words``: words covered by a 5-gram that repeats within the text, including its first occurrence
    - ``n_lines`` (non-blank), ``n_dup_lines`` (equal to an earlier line) and ``n_finished_lines`` (ending a sentence)
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    counts = docs.select(
        "doc_id",
        bind_once(split_words(text), _word_counts).alias("w"),
        bind_once(lines, _line_counts).alias("l"),
    )
    return counts.select("doc_id", "w.*", "l.*")


def score_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the ``measure`` columns, ``votes``, ``quality`` (the probability of being good) and filter flags per row.

    ``base_failed`` flags texts that are too short or too repetitive to keep regardless of the votes, including null and
    empty texts. Other texts are ``kept`` if ``quality`` is at least ``min_probability``. Duplicate rows all count
    towards the model fit and are all returned. Ids may be null, and other columns are ignored.
    """
    with_votes = materialize(measure(docs)).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    quality = LabelModel.fit(pattern_counts, len(rules)).probability_column(
        F.col("votes")
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    scored = with_votes.withColumns({"quality": quality, "base_failed": base_failed})
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def _build_counts_struct(**counts: Column) -> Column:
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _word_counts(words: Column) -> Column:
    def compute_counts(joined_text: Column) -> Column:
        word_chars = F.length(joined_text) - F.greatest(F.size(words) - 1, F.lit(0))
        plain_word_pattern = r"(?<![^ ])[^\p{L} ]?[\p{L}\p{M}]++(?:[^\p{L} ][\p{L}\p{M}]++)?[^\p{L} ]?(?![^ ])"
        nearby_repeats = F.filter(
            words,
            lambda word, i: (word == F.get(words, i - 1))
            | (word == F.get(words, i - 2)),
        )
        return _build_counts_struct(
            n_words=F.size(words),
            n_distinct_words=F.size(F.array_distinct(words)),
            word_chars=word_chars,
            n_symbols=F.regexp_count(joined_text, F.lit("[#*$%&|<>]")),
            n_punctuation=F.regexp_count(joined_text, F.lit(r"[^\p{L}\p{M}\p{N} ]")),
            n_capitals=F.regexp_count(joined_text, F.lit(r"\p{Lu}")),
            n_plain_words=F.regexp_count(joined_text, F.lit(plain_word_pattern)),
            n_echo_words=F.size(nearby_repeats),
            n_repeat_words=_count_repeated_words(words),
        )

    return bind_once(F.array_join(words, " "), compute_counts)


def _line_counts(lines: Column) -> Column:
    terminated_lines = F.filter(
        lines,
        lambda line: F.right(line, F.lit(8)).rlike(
            r"[.!?…。！？][\p{Pe}\p{Pf}\"']?\s*$"
        ),
    )
    return _build_counts_struct(
        n_lines=F.size(lines),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        n_finished_lines=F.size(terminated_lines),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting the n-grams makes duplicates adjacent. Most texts skip the sort because their n-gram hashes are all distinct.
    """
    ngram_count = F.size(words) - _REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), ngram_count)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, _REPEAT_WINDOW)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == F.get(sorted_ngrams, i - 1)["text"]) | (
                ngram["text"] == F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        increments = F.transform(
            dup_starts,
            lambda start, i: F.least(
                start - F.get(dup_starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.array_join(get_ngram(start), " ").alias("text"), start.alias("start")
        ),
    )
    exact_count = bind_once(
        bind_once(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return (
        F.when(ngram_count < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == ngram_count, 0)
        .otherwise(exact_count)
    )
