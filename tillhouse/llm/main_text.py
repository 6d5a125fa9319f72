"""Extract the main text of web pages with two-pass block classification (based on Pomikálek's thesis, 2011).

The first pass classifies each block independently by link density, length and stop-word density, and leaves short or
doubtful blocks unresolved. The second pass labels those from their nearest resolved neighbours. Only block splitting
runs in Python. Both passes are array expressions over a single row, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_prepend,
    arrow_udf,
    coalesce,
    flatten,
    get,
    least,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.html_blocks import BLOCKS_TYPE, split_blocks
from tillhouse.llm.shipping import ship_library
from tillhouse.llm.text import STOP_WORDS, bind, count_stop_words

_TEXT_TAGS = ("p", "li", "blockquote", "pre")
_SUBHEADING_TAGS = ("h2", "h3", "h4", "h5", "h6")


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Blocks inside article markup are allowed a higher link density."""

    max_link_density: float = 0.33
    max_article_link_density: float = 0.6
    short_chars: int = 70
    long_chars: int = 150
    low_stop_density: float = 0.05
    high_stop_density: float = 0.15
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages_df: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Replace the ``html`` column with ``text``, containing the article's blocks in document order, one per line.

    Character references are decoded, and whitespace within a block, including ``<br>``, collapses to one space. Null
    or empty pages, and pages without content, produce an empty string. Rows are processed independently, so
    duplicates are preserved and empty input gives empty output. Other columns pass through; an existing ``text``
    column is overwritten.
    """
    good_blocks = F.filter(
        classify_blocks(pages_df, thresholds), lambda block: block["label"] == "good"
    )
    return pages_df.withColumn("text", array_join(good_blocks["text"], "\n")).drop(
        "html"
    )


def classify_blocks(
    pages_df: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> Column:
    """Return an array column with the ``text``, ``first_label`` and final ``label`` of each block in ``html``."""
    ship_library(pages_df.sparkSession)
    blocks = arrow_udf(split_blocks, from_arrow_type(BLOCKS_TYPE))(pages_df["html"])
    return bind(
        bind(
            blocks, lambda page_blocks: _classify_context_free(page_blocks, thresholds)
        ),
        _classify_by_context,
    )


def _classify_context_free(blocks: Column, thresholds: BlockThresholds) -> Column:
    """Add a ``label`` to each block: good or bad if resolved, otherwise short or doubtful."""

    def classify_block(block: Column, best_zone: Column, long_chars: Column) -> Column:
        n_chars = length(block["text"])
        words = split(block["text"], " ")
        has_content_markup = best_zone > 0
        link_limit = when(
            has_content_markup, thresholds.max_article_link_density
        ).otherwise(thresholds.max_link_density)
        # Code has no stop words, and headings or short passages may lack them by chance.
        is_brief_text = block["tag"].rlike("^(p|li|h[1-6])$") & (
            n_chars < thresholds.long_chars
        )
        may_lack_stop_words = is_brief_text | block["tag"].isin("pre", "blockquote")
        is_content_candidate = (has_content_markup | (n_chars >= long_chars)) & ~block[
            "outside"
        ]

        def classify_by_stop_density(stop_density: Column) -> Column:
            return (
                when(
                    (stop_density >= thresholds.high_stop_density)
                    & is_content_candidate,
                    "good",
                )
                .when(
                    (stop_density >= thresholds.low_stop_density) | has_content_markup,
                    "doubtful",
                )
                .when(may_lack_stop_words, "short")
                .otherwise("bad")
            )

        return (
            when(
                (block["zone"] < best_zone) | (block["link_density"] > link_limit),
                "bad",
            )
            .when(n_chars < thresholds.short_chars, "short")
            .otherwise(
                bind(
                    count_stop_words(words, thresholds.stop_words) / size(words),
                    classify_by_stop_density,
                )
            )
        )

    def add_labels(page_stats: Column) -> Column:
        return transform(
            blocks,
            lambda block: block.withField(
                "label", classify_block(block, page_stats["zone"], page_stats["long"])
            ),
        )

    low_link_blocks = F.filter(
        blocks,
        lambda block: (block["link_density"] <= thresholds.max_link_density)
        & ~block["outside"],
    )
    best_zone = coalesce(array_max(low_link_blocks["zone"]), lit(0))
    # If every paragraph is short, treat the longest as long so the others have a good block to inherit a label from.
    max_chars = array_max(
        transform(low_link_blocks, lambda block: length(block["text"]))
    )
    return bind(
        struct(
            best_zone.alias("zone"),
            least(max_chars, lit(thresholds.long_chars)).alias("long"),
        ),
        add_labels,
    )


def _classify_by_context(blocks: Column) -> Column:
    """Label each run of unresolved blocks using the resolved block or page boundary at each end."""

    def resolve_block(
        idx: Column, prev_idx: Column, next_idx: Column, bounds: Column
    ) -> Column:
        block, prev_block, next_block = (
            get(blocks, i) for i in (idx, prev_idx, next_idx)
        )
        # The boundary of a marked-up article counts as a good neighbour for the blocks inside; a page boundary does not.
        good_before, good_after = (
            (coalesce(neighbour["zone"], lit(0)) < block["zone"]) & ~block["outside"]
            | neighbour["label"].eqNullSafe("good")
            for neighbour in (prev_block, next_block)
        )
        # Between a good and a bad neighbour, blocks inside the good neighbour's parent element count as closer to it.
        near_good_prev = good_before & (idx < bounds["leaves"])
        near_good_next = good_after & (idx >= bounds["enters"])
        is_content_like = (block["label"] == "doubtful") | block["tag"].isin(
            *_TEXT_TAGS
        )
        is_subheading = block["tag"].isin(*_SUBHEADING_TAGS)
        is_good = (
            when(good_before & good_after, True)
            .when(block["zone"] == 2, good_after | good_before & ~is_subheading)
            .when(block["tag"] == "h1", good_after & ~block["outside"])
            .when(
                is_subheading, near_good_next | good_before & (idx < bounds["resumes"])
            )
            .otherwise(is_content_like & (near_good_prev | near_good_next))
        )
        label = (
            when(idx == next_idx, block["label"]).when(is_good, "good").otherwise("bad")
        )
        return struct(
            block["text"].alias("text"),
            block["label"].alias("first_label"),
            label.alias("label"),
        )

    def resolve_run(prev_idx: Column, next_idx: Column) -> Column:
        def resolve_indices(indices: Column) -> Column:
            def find_parent_boundaries(anchor_idx: Column) -> Column:
                return F.filter(
                    indices,
                    lambda i: blocks[i]["meeting_depth"]
                    < get(blocks, anchor_idx)["depth"] - 1,
                )

            def compute_bounds(resume_idx: Column) -> Column:
                later_boundaries = F.filter(
                    find_parent_boundaries(resume_idx), lambda i: i > resume_idx
                )
                return struct(
                    resume_idx.alias("resumes"),
                    coalesce(array_min(later_boundaries), next_idx).alias("leaves"),
                    coalesce(
                        array_max(find_parent_boundaries(next_idx)), prev_idx
                    ).alias("enters"),
                )

            def is_non_prose(idx: Column) -> Column:
                return ~blocks[idx]["tag"].isin(
                    *_TEXT_TAGS, *_SUBHEADING_TAGS, get(blocks, prev_idx)["tag"]
                )

            def find_last_prose_before(end_idx: Column) -> Column:
                return array_max(
                    F.filter(
                        outside_indices,
                        lambda i: (i < end_idx) & (blocks[i]["label"] == "doubtful"),
                    )
                )

            # An article can continue outside its headline's container, up to the first non-prose block.
            outside_indices = F.filter(indices, lambda i: blocks[i]["outside"])
            last_prose_idx = bind(
                coalesce(array_min(F.filter(outside_indices, is_non_prose)), next_idx),
                find_last_prose_before,
            )
            bounds = bind(coalesce(last_prose_idx, prev_idx), compute_bounds)
            return bind(
                bounds,
                lambda run_bounds: transform(
                    indices, lambda i: resolve_block(i, prev_idx, next_idx, run_bounds)
                ),
            )

        return bind(
            F.filter(sequence(prev_idx + 1, next_idx), lambda i: i < size(blocks)),
            resolve_indices,
        )

    nullable_indices = transform(
        blocks, lambda block, i: when(block["label"].isin("good", "bad"), i)
    )
    resolved_indices = array_compact(nullable_indices)
    return flatten(
        zip_with(
            array_prepend(resolved_indices, -1),
            array_append(resolved_indices, size(blocks)),
            resolve_run,
        )
    )
