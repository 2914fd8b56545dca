"""Passages that repeat across documents, removed but for their first occurrence.

Every three consecutive lines are hashed together; where they are short, the
window takes in further lines, so that no window is too small to mean anything.
Windows whose hash occurs more than once in the whole table are repeats; all but
the first cover the lines they stand on, and the covered lines are removed. Only
DataFrame functions are used.

Long lines are wrapped after sentences, after long clauses, and where no
punctuation comes for long, after some words. These places depend on the nearest
characters only, so a passage is wrapped alike wherever it stands, and 50 words of
usual prose hold a whole window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_LINES = (3, 6, 12, 24)
"""Lines of a window: the first of these numbers that gives it enough characters."""
MIN_CHARS = 80
"""Characters a window needs: shorter ones, such as closing brackets, repeat by nature."""
_LINE_ENDS = (
    r"(?<=[\n ])(?!\z)(?:(?<=\n)"
    r"|(?<=[.!?] )(?<=[^\n.!?]{12}[.!?]{1,3} )|(?<=[,;:] )(?<=[^\n.,;:!?]{40}. )|(?<=[aeosAEOS] )(?<=[^\n.,;:!?]{60} )"
    r"|(?<=[.,;:!?] )(?<=[.,;:!?] [^ ]{1,15}[aeosAEOS][.,;:!?]{1,3} ))"
)
"""After line breaks, sentences and long clauses; else after words chosen by their last letter,
where no punctuation comes for long or where every word has some. Each long look back follows a
short one that fails at most places, which halves the time."""


def lines_of(text: Column) -> Column:
    """Lines with their line breaks and spaces; joined together they are the text again."""
    return F.split(text, _LINE_ENDS)


def _with(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def windows_of(text: Column) -> Column:
    """Hash and number of lines of each window, by its first line; null where too few characters follow."""

    def measured(held: Column) -> Column:
        def window(_: Column, i: Column) -> Column:
            found = F.lit(None)
            for size in reversed(WINDOW_LINES):
                lines = [F.get(held, i + step) for step in range(size)] if size == WINDOW_LINES[0] else None
                if lines:
                    chars, digest = sum((line["chars"] for line in lines), F.lit(0)), F.xxhash64(*(line["hash"] for line in lines))
                else:
                    part = F.slice(held, i + 1, F.lit(size))
                    chars = F.when(F.size(held) >= i + size, F.aggregate(part, F.lit(0), lambda n, line: n + line["chars"]))
                    digest = F.xxhash64(part["hash"])
                found = F.when(chars >= MIN_CHARS, F.struct(digest.alias("hash"), F.lit(size).alias("size"))).otherwise(found)
            return found

        return F.transform(held, window)

    lines = F.transform(lines_of(text), lambda line: F.struct(F.xxhash64(F.btrim(line, F.lit(" \n\r\t"))).alias("hash"), F.length(line).alias("chars")))
    return _with(lines, measured)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove repeated passages from ``text``; ``n_removed`` is the number of lines that went.

    The first occurrence is the one in the document with the smallest
    ``doc_id``, and there the one nearest the beginning; it stays whole, also
    where a later one overlaps it. Every document stays, even if nothing is left
    of its text. Null and empty texts, and those under three lines, are returned
    as they are. ``doc_id`` is unique; other columns pass through, except a
    former ``n_removed``.
    """
    documents = documents.drop("n_removed")
    windows = documents.select("doc_id", F.posexplode(windows_of(F.col("text"))).alias("line", "window")).filter("window is not null")
    windows = windows.select("doc_id", "line", "window.hash", "window.size")
    # One shuffle and sort brings equal windows together in order, so texts are cut into windows only once.
    places = Window.partitionBy("hash").orderBy(F.asc_nulls_last("doc_id"), "line")
    first_doc = F.first("doc_id").over(places.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = windows.select("doc_id", "line", "size", first_doc.alias("first_doc"), F.lag("line").over(places).alias("before"))
    # Later documents lose the whole window, the first one what follows an equal window.
    start = F.when(F.col("doc_id") != F.col("first_doc"), F.col("line")).otherwise(F.greatest("line", F.col("before") + F.col("size")))
    found = found.filter("before is not null").select("doc_id", F.struct(start.alias("start"), (F.col("line") + F.col("size") - 1).alias("end")).alias("part"))
    covered = F.array_distinct(F.flatten(F.transform(F.collect_list("part"), lambda part: F.sequence(part["start"], part["end"]))))
    found = found.groupBy("doc_id").agg(covered.alias("_covered"))
    rows = documents.join(found, "doc_id", "left")

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_covered"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "")

    shorter = _with(lines_of(F.col("text")), rest)
    return rows.select(
        *(F.when(F.col("_covered").isNull(), F.col("text")).otherwise(shorter).alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns),
        F.when(F.col("_covered").isNull(), 0).otherwise(F.size("_covered")).cast("long").alias("n_removed"),
    )
