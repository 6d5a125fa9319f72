"""Tests that source targets match a reference allocation and that systematic sampling is within one document of them."""

from collections import Counter

import pytest

from tests.llm.samples import documents, get_executed_plan
from tillhouse.llm.mixing import mix_documents, plan_mix


def compute_expected_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    capped_targets: dict = {}
    while uncapped_weights := {
        source: weight
        for source, weight in weights.items()
        if source not in capped_targets
    }:
        size_per_weight = (
            budget * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(uncapped_weights.values())
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in uncapped_weights
            if uncapped_weights[source] * size_per_weight > max_repeats * sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * size_per_weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped
    return capped_targets


def test_sampled_sizes_are_within_one_document_of_redistributed_targets(spark):
    doc_counts = {
        "": 3,
        "Z": 200,
        "a": 900,
        "é": 150,
        "\uffff": 40,
        "😀": 300,
        None: 250,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w " * (doc_id * 7 % 40) if doc_id % 50 else None, source)
        for doc_id, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows)
    plan_df = plan_mix(docs_df, (5, 2, 1), 1.5, 2)
    plan_rows = plan_df.collect()

    sizes = {
        source: sum(
            len(text or "") // 2 for _, text, doc_source in rows if doc_source == source
        )
        for source in doc_counts
    }
    targets = compute_expected_targets(
        sizes, dict(zip(doc_counts, (5, 2, 1) * 3)), 1.5, 2
    )
    assert sorted(row.doc_id for row in plan_rows) == list(range(len(rows)))
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            and row.taken == row.copies * row.size
        )
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in plan_rows if row.source == source) - target)
            < 40
        )
    assert sorted(
        plan_mix(docs_df.repartition(5), (5, 2, 1), 1.5, 2).collect()
    ) == sorted(plan_rows)
    assert "Python" not in get_executed_plan(plan_df)


def test_edge_case_rows_are_emitted_unchanged_with_planned_copy_counts(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, "d " * 50_000, "long"),
        (3, "", "blank"),
    ]
    docs_df = documents(spark, [*rows, (4, "e", "unnamed")])
    mixed_df = mix_documents(
        docs_df,
        plan_mix(
            docs_df, {"x": 1, None: 1, "long": 0.5, "blank": 9}, budget=5, max_repeats=3
        ),
    )
    assert mixed_df.columns == docs_df.columns
    assert Counter(mixed_df.collect()) == Counter(
        docs_df.filter("NOT source <=> 'unnamed' AND text != ''").collect() * 3
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert mix_documents(docs_df, plan_mix(docs_df, [1])).isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        plan_mix(documents(spark, []), [1, -1])
