"""Word splitting and other column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    coalesce,
    greatest,
    lit,
    split,
    transform,
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or that the they this to was we with you
    als auch auf das dem den der des die ein eine für im in ist mit nicht sich sie und von zu
    au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une
    al como con de del el en es la las lo los no para por que se su un una y
    """.split())


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return array_remove(split(coalesce(text, lit("")), r"\s"), "")


def count_stop_words(words: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Count the stop words in ``words``, matching lowercase, capitalised and uppercase forms."""
    case_variants = {
        variant
        for word in stop_words
        for variant in (word, word.capitalize(), word.upper())
    }
    return F.size(F.filter(words, lambda word: word.isin(*sorted(case_variants))))


def build_shingles(words: Column, size: int) -> Column:
    """Return all n-grams of ``size`` words as structs with fields "0", "1" and so on.

    Pass ``words`` through ``bind`` so that it is evaluated only once.
    """
    n_shingles = greatest(F.size(words) - (size - 1), lit(0))
    return arrays_zip(
        *(F.slice(words, i + 1, n_shingles).alias(str(i)) for i in range(size))
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even with repeated or nested references to it."""
    return transform(array(value), func)[0]
