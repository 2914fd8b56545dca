"""Document fingerprints by winnowing, in DataFrame functions only.

The text is a sequence of words. Every run of ``gram`` words is hashed, and in
every window of ``window`` such hashes the smallest is chosen, the rightmost
of equals. A passage of at least ``gram + window - 1`` words that two texts
share therefore gives both the same choice. Fingerprints keep the chosen
hashes with their word positions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 4
_PLACE_BITS = 24
_PLACES = 1 << _PLACE_BITS


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is computed once per row, however often it is named."""
    return F.get(F.transform(F.array(value), use), 0)


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """Chosen hashes in text order, each packed with its position into one long.

    The upper 40 bits are the hash; the lower ones count down from the first
    word, so that the smallest value of a window is the rightmost of its
    smallest hashes. A text of fewer than ``gram`` words has one hash of all
    of them; null, empty and blank texts have none. Case and white space
    don't matter. Positions repeat after 16 million words.
    """
    words = F.transform(F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " ")), " "), lambda word: F.xxhash64(word))

    def runs(items: Column, size: int) -> Column:
        """The items that begin a run of ``size``; the first one if there are fewer."""
        return F.slice(items, 1, F.greatest(F.size(items) - (size - 1), F.lit(1)))

    def pack(hashed: Column, place: Column) -> Column:
        return F.shiftleft(F.shiftright(hashed, _PLACE_BITS), _PLACE_BITS) + (F.lit(_PLACES - 1) - place % _PLACES)

    def near(items: Column, i: Column, size: int) -> list[Column]:
        """The item at ``i`` and those after it, null beyond the end."""
        return [F.get(items, i + step) for step in range(size)]

    grams = _once(words, lambda held: F.transform(runs(held, gram), lambda _, i: pack(F.xxhash64(*near(held, i, gram)), i)))
    chosen = _once(grams, lambda held: F.array_distinct(F.transform(runs(held, window), lambda _, i: F.least(*near(held, i, window)))))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"\S"), chosen).otherwise(F.array().cast("array<bigint>"))


def hashes(marks: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(marks, lambda mark: F.shiftright(mark, _PLACE_BITS)))


def positions(marks: Column) -> Column:
    """For each mark of a fingerprint the word at which its run begins, counted from 0."""
    return F.transform(marks, lambda mark: F.lit(_PLACES - 1) - F.pmod(mark, F.lit(_PLACES)))


def digest(marks: Column) -> Column:
    """Short form of a fingerprint: equal texts have equal ones."""
    return F.sha2(marks.cast("string"), 256)


def likeness(marks: Column, others: Column) -> Column:
    """Share of hashes that two fingerprints have in common; 1 for two empty ones."""
    ours, theirs = hashes(marks), hashes(others)
    every = F.size(F.array_union(ours, theirs))
    return F.when(every == 0, 1.0).otherwise((F.size(ours) + F.size(theirs) - every) / every)


def with_next(rows: DataFrame, key: str, columns: dict[str, str], derived: dict[str, Column] | None = None, parts: int | None = None) -> DataFrame:
    """Add the values of the next row by descending ``key``; the last row gets those of the first.

    ``columns`` maps a column to the name of its copy. ``derived`` columns are
    added after the shuffle, so they needn't pass through it, and can be copied
    too. Keys are unique and not null. Rows are split into ranges of the key that are worked on alone; the
    row at the top of each range is also handed to the range above it, whose
    last row needs it.
    """
    parts = parts or 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # several to a task, which evens them out
    edges = rows.agg(F.array_sort(F.array_distinct(F.concat(F.percentile_approx(key, [i / parts for i in range(1, parts)], 100 * parts), F.array(F.max(key)))))).first()[0]
    edges = [edge for edge in edges or [] if edge is not None]
    if not edges:
        return rows.withColumns(derived or {}).select("*", *(F.col(c).alias(name) for c, name in columns.items()))
    top = F.array(*map(F.lit, edges))
    home = F.size(F.filter(top, lambda edge: edge < F.col(key)))  # range i ends at edges[i]
    above = F.when(F.array_contains(top, F.col(key)), (home + 1) % len(edges))
    places = F.array(F.struct(home.alias("range"), F.lit(False).alias("guest")), F.when(above.isNotNull(), F.struct(above.alias("range"), F.lit(True).alias("guest"))))
    spread = rows.select("*", F.explode(F.array_compact(places)).alias("_at")).select("*", F.col("_at.range").alias("_range"), F.col("_at.guest").alias("_guest"))
    spread = spread.drop("_at").repartition("_range").withColumns(derived or {})
    order = Window.partitionBy("_range").orderBy("_guest", F.col(key).desc())
    following = [F.lead(c).over(order).alias(name) for c, name in columns.items()]
    return spread.select("*", *following).filter(~F.col("_guest")).drop("_range", "_guest")
