"""Tests that quality counts match a reference implementation and each rule flags the text it targets."""

import random
from collections import Counter

from tests.comparing import assert_matches_sql
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    split_words,
)
from tillhouse.llm.plain_sql import QUALITY_COUNTS_SQL
from tillhouse.llm.quality_rules import (
    RULES,
    QualityRule,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from tillhouse.llm.queries import quality_verdicts, read_table


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<é>\r\n", "\n "], k=rng.randrange(60)))
        for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x " * 6,
        prose(1, 60_000) + " " + prose(1, 30),
    ]
    rows = sorted(evaluate_quality_rules(documents(spark, enumerate(texts))).collect())
    assert [row[1:6] for row in rows] == list(map(plain_counts, texts))


def test_each_rule_flags_its_violation_and_clean_prose_passes(spark):
    # Deliberately low-quality texts, one per rule.
    lines = [prose(seed, 15) for seed in range(6)]
    failing_text_by_rule = {
        "too_short": prose(1, 9),
        "repeated_passages": prose(1, 30) + " " + prose(1, 30),
        "word_length": prose(1, topic="x" * 20),
        "symbols": prose(1, topic="#"),
        "capitals": prose(1).upper(),
        "few_letters": prose(1, 40) + " " + " ".join(map(str, range(100, 120))),
        "few_stop_words": prose(1).replace(" ", "x "),
        "repeated_lines": prose(1, 200) + "\nbuy" * 5,
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "\r\n".join(f"{line}..." for line in lines),
    }
    assert list(failing_text_by_rule) == [rule.name for rule in RULES]
    docs = documents(
        spark,
        [
            *enumerate(failing_text_by_rule.values()),
            (None, prose(2)),
            (None, prose(2)),
            (99, None),
        ],
    )
    failed_rules = dict(
        evaluate_quality_rules(docs).select("doc_id", "failed_rules").collect()
    )
    assert [
        name
        for n, name in enumerate(failing_text_by_rule)
        if name not in failed_rules[n]
    ] == []
    assert (
        filter_by_quality_rules(docs).collect()
        == docs.filter("doc_id IS NULL").collect()
    )
    assert evaluate_quality_rules(docs.limit(0)).isEmpty()


def test_rule_bounds_are_inclusive(spark):
    rules = [
        QualityRule("symbols", "n_symbols", per="n_words", at_least=25, at_most=50)
    ]
    docs = documents(spark, enumerate(["a b c d #", "a b c #", "a #", "a # #"]))
    assert [row.doc_id for row in filter_by_quality_rules(docs, rules).collect()] == [
        1,
        2,
    ]


def test_query_is_single_pass_and_matches_reference_sql_and_labels(spark, medium_data):
    verdicts_df = quality_verdicts(spark, medium_data)
    assert not any(
        operator in get_executed_plan(verdicts_df)
        for operator in ("Python", "Exchange", "Generate")
    )
    assert_matches_sql(
        verdicts_df.drop("kept", "failed_rules"), medium_data, QUALITY_COUNTS_SQL
    )
    labelled_rows = (
        verdicts_df.join(read_table(spark, medium_data, "labels"), "doc_id")
        .filter("NOT base_failed")
        .collect()
    )
    assert sum(row.kept == bool(row.quality) for row in labelled_rows) >= 0.99 * len(
        labelled_rows
    )
