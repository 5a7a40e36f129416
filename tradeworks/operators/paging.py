"""Pages of a long result without sorting all of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges that keys are counted in at a time, and rows that are few enough to be sorted for a page.
RANGES, SORTED_ROWS = 1_000, 100_000


def page_by_key(hits: DataFrame, key: str, page: int, size: int) -> DataFrame:
    """Rows ``page * size`` onwards of ``hits`` in the order of ``key`` (an integer column), ``size`` at most.

    Adds pos (0-based, among all hits), total_elements and total_pages.  Hits
    are counted by ranges of the key, and the range that holds the page is
    divided again until few rows are left to sort; so a page far down costs the
    same as the first.  A page past the end is empty; rows without key have none.
    """
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    hits = hits.filter(F.col(key).isNotNull())
    low, high, total = hits.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    before, first, rows = 0, page * size, total
    if first >= total:
        low, high = 0, -1
    while low < high and rows > max(SORTED_ROWS, size):
        width = (high - low) // RANGES + 1
        part = F.floor((F.col(key) - low) / width).cast("bigint")
        counts = sorted(tuple(r) for r in hits.filter(F.col(key).between(low, high)).groupBy(part).count().collect())
        # Keep the ranges from the one with the page's first row to the one with its last.
        kept, at = [], before
        for number, n in counts:
            if at + n > first and at < first + size:
                kept.append((number, at, n))
            at += n
        left = sum(n for *_, n in kept)
        if left == rows:
            break  # one key, or a page of the whole range
        before, rows = kept[0][1], left
        low, high = low + kept[0][0] * width, min(high, low + (kept[-1][0] + 1) * width - 1)
    order = [key, *[c for c in hits.columns if c != key]]
    rows = hits.filter(F.col(key).between(low, high)).orderBy(*order).offset(first - before if low <= high else 0).limit(size)
    # The window numbers one page.
    return rows.select((F.row_number().over(Window.orderBy(*order)) - 1 + first).cast("bigint").alias("pos"), *hits.columns,
                       F.lit(total).cast("bigint").alias("total_elements"), F.lit(-(-total // size)).cast("bigint").alias("total_pages"))
