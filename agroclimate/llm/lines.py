"""Removal of lines that many documents repeat, with Spark's own functions only.

Line hashes are range-partitioned together with their document and sorted by position, so that a
line found in a third of all documents still spreads over many tasks. What comes back per document
is a run-length compressed bitmap of its lines; texts are only touched when it is applied.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, functions as F

from agroclimate.llm.common import WHITESPACE, same_document, shared_table, with_row


def line_keys(text: Column) -> Column:
    """One key per ``\\n``-separated line: stripped of ASCII white space, A-Z lower-cased."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE)))


def line_occurrences(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``h1``, ``h2`` (96 bits of a line's hash), ``doc``, ``text_key`` and the line's ``positions`` there."""
    lines = (
        with_row(docs, id_col, text_col)
        .select("doc", "text_key", F.posexplode(line_keys(F.col("text"))).alias("position", "key"))
        .where(F.char_length("key") >= min_chars)
        .select(F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"), "doc", "text_key", "position")
    )
    by = ["h1", "h2", "doc", "text_key"]
    ordered = lines.repartitionByRange(*by).sortWithinPartitions(*by, "position")
    return ordered.groupBy(*by).agg(F.array_sort(F.collect_set("position")).alias("positions"))


def as_runs(positions: Column) -> Column:
    """Ascending ``positions`` as maximal runs of neighbours: an array of (``first``, ``last``)."""
    opens = lambda x, i: F.coalesce(F.get(positions, i - 1) < x - 1, F.lit(True))
    closes = lambda x, i: F.coalesce(F.get(positions, i + 1) > x + 1, F.lit(True))
    return F.arrays_zip(F.filter(positions, opens).alias("first"), F.filter(positions, closes).alias("last"))


def keep_bitmaps(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Which lines the documents that lose some keep: ``doc``, ``text_key`` and ``dropped``, see :func:`as_runs`.

    Every line outside the runs of ``dropped`` stays. A line goes if its key
    has at least ``min_chars`` characters and occurs in ``min_docs`` documents or more. With
    ``keep_first`` its first occurrence, by document and position, stays. Repeated rows (same id
    and text) count as one document; rows with equal ids and different texts as several.
    """
    found = shared_table(line_occurrences(docs, id_col, text_col, min_chars), "line-occurrences")
    common = (
        found.groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"), F.min(F.struct("doc", "text_key")).alias("first"))
        .where(F.col("n_docs") >= min_docs)
    )
    dropped = F.col("positions")
    if keep_first:
        is_first = F.struct("doc", "text_key").eqNullSafe(F.col("first"))
        dropped = F.when(is_first, F.slice("positions", 2, F.size("positions"))).otherwise(dropped)
    return (
        found.join(common, ["h1", "h2"])
        .select("doc", "text_key", dropped.alias("positions"))
        .where(F.size("positions") > 0)
        .groupBy("doc", "text_key")
        .agg(F.array_sort(F.flatten(F.collect_list("positions"))).alias("positions"))
        .select("doc", "text_key", as_runs(F.col("positions")).alias("dropped"))
    )


def apply_bitmap(lines: Column, dropped: Column) -> Column:
    """The lines outside the ``dropped`` runs, taken run by run."""
    before = F.concat(F.array(F.lit(-1)), dropped["last"])
    after = F.concat(dropped["first"], F.array(F.size(lines)))
    runs = F.arrays_zip(before.alias("before"), after.alias("after"))
    kept = F.transform(runs, lambda r: F.slice(lines, r["before"] + 2, r["after"] - r["before"] - 1))
    return F.flatten(kept)


def drop_common_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **rule) -> DataFrame:
    """``row`` (the given columns), ``n_lines``, ``n_dropped`` and ``kept_text`` of every document.

    A null or empty text is one empty line. ``rule``: see :func:`keep_bitmaps`.
    """
    all_docs = with_row(docs, id_col, text_col)
    maps = keep_bitmaps(docs, id_col=id_col, text_col=text_col, **rule)
    lines = F.split("text", "\n")
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.concat_ws("\n", apply_bitmap(lines, F.col("dropped")))
    )
    n_dropped = F.aggregate("dropped", F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    return all_docs.join(maps, same_document(all_docs, maps), "left").select(
        "row",
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped"),
        kept.alias("kept_text"),
    )
