"""Rule-based quality filtering: a table of thresholds compiled into a single projection of built-in functions.

The signals follow Rae et al., "Scaling Language Models" (2021), appendix A. No shuffle is required, and the cost
per text is at most O(n log n) in its number of words.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.text import (
    STOP_WORDS,
    bind,
    count_stop_words,
    build_shingles,
    split_words,
)

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRule:
    """Thresholds on the ``signal`` count or, if ``per`` is set, on ``signal`` as a percentage of the ``per`` count.

    Texts with fewer than ``from_words`` words always pass because their ratios are too noisy.
    """

    name: str
    signal: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def fails(self, counts: Column) -> Column:
        """Return whether ``counts`` violates the rule. Avoids division so that values exactly on a bound pass."""
        value, denominator = (
            (100 * counts[self.signal], counts[self.per])
            if self.per
            else (counts[self.signal], lit(1))
        )
        below_min = (
            lit(False) if self.at_least is None else value < denominator * self.at_least
        )
        above_max = (
            lit(False) if self.at_most is None else value > denominator * self.at_most
        )
        return (counts["n_words"] >= self.from_words) & (below_min | above_max)


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=10),
    QualityRule("repeated_passages", "n_repeat_words", per="n_words", at_most=20),
)

RULES = (
    *BASE_RULES,
    QualityRule(
        "word_length",
        "word_chars",
        per="n_words",
        at_least=250,
        at_most=1200,
        from_words=20,
    ),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=10),
    QualityRule("capitals", "n_capitals", per="word_chars", at_most=50),
    QualityRule(
        "few_letters", "n_letterless_words", per="n_words", at_most=20, from_words=30
    ),
    QualityRule(
        "few_stop_words", "n_stop_words", per="n_words", at_least=4, from_words=40
    ),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=50),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=90),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=30),
)


def evaluate_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all ``compute_text_counts`` fields, ``failed_rules`` (in rule order) and ``kept`` per row.

    Null or empty texts have counts of 0. Each row is evaluated independently on its full text, regardless of id,
    so duplicates are preserved and empty input gives empty output. Other columns are ignored.
    """
    results = documents.select(
        "doc_id", _evaluate_rules(col("text"), rules, stop_words).alias("verdict")
    )
    return results.selectExpr(
        "doc_id", "verdict.counts.*", "verdict.failed_rules"
    ).withColumn("kept", size("failed_rules") == 0)


def filter_by_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows whose text passes every rule, preserving all columns."""
    return documents.filter(
        size(_evaluate_rules(col("text"), rules, stop_words)["failed_rules"]) == 0
    )


def compute_text_counts(text: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts that rules can reference. Blank lines are not counted."""
    text = coalesce(text, lit(""))

    def build_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts_by_name = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": regexp_count(
                concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
            ),
            "n_stop_words": count_stop_words(words, stop_words),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦·]\s"))
            ),
            "n_ellipsis_lines": regexp_count(
                text, lit(r"(?dm)[.…](?<=\.\.\.|…)[ \t\r]*+$")
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts_by_name.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return bind(
        struct(split_words(text).alias("words"), lines.alias("lines")), build_counts
    )


def _evaluate_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Iterable[str]
) -> Column:
    def apply_rules(counts: Column) -> Column:
        failed_rules = array_compact(
            array(*(when(rule.fails(counts), rule.name) for rule in rules))
        )
        return struct(
            counts.alias("counts"),
            failed_rules.cast("array<string>").alias("failed_rules"),
        )

    return bind(compute_text_counts(text, stop_words), apply_rules)


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, i - 1)["window"],
                get(sorted_entries, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # ``least`` ignores the null gap before the first n-gram, so that n-gram is counted in full.
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngrams: Column, hashes: Column) -> Column:
        starts = sequence(lit(1), size(ngrams))
        entries = arrays_zip(
            hashes.alias("hash"), ngrams.alias("window"), starts.alias("start")
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            bind(bind(sort_array(entries), find_duplicate_starts), count_covered_words)
        )

    # Hashes only speed up the sort and rule out duplicates; n-grams with equal hashes are compared word by word.
    def hash_and_count(ngrams: Column) -> Column:
        return bind(
            transform(ngrams, lambda ngram: xxhash64(ngram)),
            lambda hashes: count_repeated_words(ngrams, hashes),
        )

    return bind(build_shingles(words, REPEAT_WINDOW), hash_and_count)
