"""String similarity as a Spark column expression.

``similarity(a, b) = 200 * LCS(a, b) / (len(a) + len(b))`` where LCS is the
longest common subsequence over characters (Unicode code points, case and
spaces as written). Two empty strings score 100.

The LCS is computed JVM-side: ``aggregate`` folds over the characters of
``a`` carrying one dynamic-programming row, which an inner ``aggregate``
rebuilds over the characters of ``b``. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def characters(text: Column) -> Column:
    """Array of the code points of ``text`` as one-character strings."""
    return F.regexp_extract_all(text, F.lit(r"(?s)."), 0)


def lcs_length(a: Column, b: Column) -> Column:
    """Length of the longest common subsequence of two strings."""
    chars_a, chars_b = characters(a), characters(b)
    len_b = F.size(chars_b)
    first_row = F.array_repeat(F.lit(0), len_b + 1)

    def next_row(prev: Column, char: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), len_b),
            F.array(F.lit(0)),
            lambda row, j: F.concat(row, F.array(
                F.when(F.get(chars_b, j - 1) == char, F.get(prev, j - 1) + 1)
                .otherwise(F.greatest(F.get(prev, j), F.get(row, j - 1))))),
        )

    return (F.when((F.size(chars_a) == 0) | (len_b == 0), F.lit(0))
            .otherwise(F.get(F.aggregate(chars_a, first_row, next_row), len_b)))


def name_length(text: Column) -> Column:
    """Number of code points, consistent with :func:`characters`."""
    return F.length(text)


def similarity(a: Column, b: Column) -> Column:
    """``200 * LCS / (len(a) + len(b))`` as a double; 100 for two empty strings."""
    total = name_length(a) + name_length(b)
    return (F.when(total == 0, F.lit(100.0))
            .otherwise(F.lit(200.0) * lcs_length(a, b) / total))


def may_reach(a: Column, b: Column, threshold: float) -> Column:
    """Cheap filter that never rejects a pair whose similarity reaches ``threshold``.

    Two necessary conditions hold for such a pair: the shorter string is long
    enough (``200 * min >= t * (la + lb)``), and the Levenshtein distance, which
    never exceeds the insert/delete distance ``la + lb - 2 * LCS``, is at most
    ``(100 - t) * (la + lb) / 100``.
    """
    la, lb = name_length(a), name_length(b)
    total = la + lb
    return ((F.lit(200.0) * F.least(la, lb) >= F.lit(float(threshold)) * total)
            & (F.lit(100.0) * F.levenshtein(a, b)
               <= F.lit(100.0 - threshold) * total))
