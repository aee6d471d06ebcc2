"""Removal of passages that occur more than once, in one document or in several, to the byte.

Every run of ``length`` bytes holds an anchor, the 100-byte string with the least hash in it; equal runs
have equal anchors at the same place. The runs around one anchor form a stretch. Stretches that are
equal as a whole repeat all their runs. Where stretches around equal anchors differ, their runs are
suffix-sorted: a merge sort that compares two suffixes by binary search for their common extension,
with prefix polynomial hashes. Neighbours in that order that agree over ``length`` bytes are repeats;
their bytes are compared to rule out a collision of hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from agroclimate.llm.common import drop_tables, map_texts, shared_table, with_row

ANCHOR = 100
#: Texts are read in parts of this many bytes, so that a position fits the low bits of an anchor's rank.
PART = 1 << 20
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xC2B2AE3D27D4EB4F)


@lru_cache(8)
def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``size``."""
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``text``, from which any substring's hash follows."""

    def __init__(self, text: bytes, base: int = BASES[0]):
        size = 1 << max(16, len(text).bit_length())
        self.text, self.power = np.frombuffer(text, np.uint8), powers(base, size)
        values = np.random.default_rng(base % 1000).integers(0, 2**64, 256, np.uint64)
        self.prefix = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(values[self.text] * self.power[: len(text)], out=self.prefix[1:])

    def rolling(self, width: int, base: int = BASES[0]) -> np.ndarray:
        """Hashes of all substrings of ``width`` bytes, the same wherever they stand."""
        back = powers(pow(base, -1, 2**64), len(self.power))
        return (self.prefix[width:] - self.prefix[:-width]) * back[: len(self.prefix) - width]

    def same(self, x: np.ndarray, y: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        """Whether the substrings of ``n`` bytes from ``x`` and from ``y`` have equal hashes."""
        a, b = self.prefix[x + n] - self.prefix[x], self.prefix[y + n] - self.prefix[y]
        return a * self.power[y] == b * self.power[x]

    def common(self, x: np.ndarray, y: np.ndarray, most: int) -> np.ndarray:
        """Length of the common extension from ``x`` and ``y``, ``most`` at the highest."""
        low, high = np.zeros(len(x), np.int64), np.full(len(x), most)
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.same(x, y, middle)
            low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
        return low


def stretches(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``anchor`` and ``stretch`` (hashes), the first and last run start that share the anchor, and its offset."""
    for part in range(0, len(text) - length + 1, PART):
        own = text[part : part + PART + length - 1]
        anchors = PrefixHashes(own).rolling(ANCHOR)
        mixed = (anchors ^ (anchors >> np.uint64(29))) * np.uint64(BASES[1])
        low_bits = np.uint64(2 * PART - 1)
        least = (mixed & ~low_bits) | np.arange(len(mixed), dtype=np.uint64)
        span, width = 1, length - ANCHOR + 1
        while 2 * span <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < width:
            least = np.minimum(least[: span - width], least[width - span :])
        at = (least & low_bits).astype(np.int64)
        firsts = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1])
        lasts = np.append(firsts[1:], len(at)) - 1
        places = at[firsts]
        found = (anchors.view(np.int64)[places], firsts, lasts, places - firsts)
        for anchor, first, last, offset in zip(*(column.tolist() for column in found)):
            digest = xxhash.xxh3_64_intdigest(own[first : last + length])
            yield anchor, digest - (1 << 63), part + first, part + last, offset


def suffix_order(hashes: PrefixHashes, starts: np.ndarray, block: np.ndarray, length: int) -> np.ndarray:
    """Order of the suffixes at ``starts`` within each ``block`` (ascending), by their first ``length`` bytes.

    A bottom-up merge sort over all blocks at once: a suffix finds its place in the neighbouring run
    by binary search.
    """
    order = np.arange(len(starts))
    first = np.searchsorted(block, block)
    size = np.searchsorted(block, block, "right") - first
    place = order - first
    width = 1
    while width < size.max(initial=0):
        run = place // width
        begin = np.minimum((run ^ 1) * width, size)
        low, high = begin.copy(), np.minimum(begin + width, size)
        todo = np.flatnonzero(low < high)
        while len(todo):
            middle = (low[todo] + high[todo]) // 2
            x, y = starts[order[todo]], starts[order[first[todo] + middle]]
            same = hashes.common(x, y, length)
            inside = np.minimum(same, length - 1)
            cx, cy = hashes.text[x + inside], hashes.text[y + inside]
            # equal suffixes keep the order of their runs
            after = np.where(same == length, run[todo] % 2 == 1, cy < cx)
            low[todo] = np.where(after, middle + 1, low[todo])
            high[todo] = np.where(after, high[todo], middle)
            todo = todo[low[todo] < high[todo]]
        merged = first + (run // 2) * 2 * width + place % width + low - begin
        order[merged] = order.copy()
        width *= 2
    return order


def verified(text: bytes, x: np.ndarray, y: np.ndarray, length: int) -> bool:
    """Whether the bytes agree for every pair of starts; neighbouring pairs are compared as one."""
    by = np.lexsort((x, y - x))
    x, y = x[by], y[by]
    new = np.flatnonzero((np.diff(x, prepend=-2) != 1) | (np.diff(y, prepend=-2) != 1))
    ends = np.append(new[1:], len(x)) - 1
    return all(text[x[i] : x[j] + length] == text[y[i] : y[j] + length] for i, j in zip(new, ends))


def repeated_starts(
    groups: np.ndarray, anchors: np.ndarray, stretch: list[bytes], length: int, keep_first: bool = False
) -> list[np.ndarray]:
    """For every stretch, the run starts in it that another stretch of its group repeats, or an earlier one with ``keep_first``.

    ``anchors`` are the places of the anchor in the stretches. Only runs with the anchor at the same
    place can be equal, so that those form the blocks to be sorted.
    """
    text = b"".join(stretch)
    sizes = np.array([len(s) for s in stretch])
    begins = np.cumsum(sizes) - sizes
    runs = sizes - length + 1
    member = np.repeat(np.arange(len(stretch)), runs)
    inside = np.arange(len(member)) - np.repeat(np.cumsum(runs) - runs, runs)
    key = groups[member] * length + anchors[member] - inside
    by = np.argsort(key, kind="stable")
    member, inside, key = member[by], inside[by], key[by]
    starts = begins[member] + inside
    for base in BASES:
        hashes = PrefixHashes(text, base)
        order = suffix_order(hashes, starts, key, length)
        x, y = starts[order[:-1]], starts[order[1:]]
        equal = np.flatnonzero((key[1:] == key[:-1]) & hashes.same(x, y, length))
        if verified(text, x[equal], y[equal], length):
            break
    else:
        raise ArithmeticError("hashes of different passages collide for every base")
    hit = np.zeros(len(starts), bool)
    hit[order[equal + 1]] = True
    if not keep_first:
        hit[order[equal]] = True
    found = np.sort(starts[hit])
    cuts = np.searchsorted(found, begins)
    return [own - begin for own, begin in zip(np.split(found, cuts[1:]), begins)]


def as_spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal spans that runs of ``length`` from the ascending ``starts`` cover."""
    if not len(starts):
        return []
    new = np.flatnonzero(np.diff(starts, prepend=starts[0] - length - 1) > length)
    return list(zip(starts[new].tolist(), (starts[np.append(new[1:], len(starts)) - 1] + length).tolist()))


def sorted_repeats(pieces: DataFrame, length: int, keep_first: bool = False, batch: int = 2000) -> DataFrame:
    """Spans ``text_key``, ``from``, ``to`` that the suffix sort finds among stretches with equal anchors."""

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        anchors, keys, firsts, offsets, texts = zip(*rows)
        groups = np.unique(np.array(anchors), return_inverse=True)[1]
        out = [
            (key, first + a, first + b)
            for key, first, starts in zip(keys, firsts, repeated_starts(groups, np.array(offsets), texts, length, keep_first))
            for a, b in as_spans(starts, length)
        ]
        columns = zip(*out) if out else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["text_key", "from", "to"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for rows in batches:
            for row in zip(*(column.to_pylist() for column in rows.columns)):
                if len(held) >= batch and row[0] != held[-1][0]:
                    yield solve(held)
                    held = []
                held.append(row)
        if held:
            yield solve(held)

    grouped = pieces.select("anchor", "text_key", "first", "offset", "piece").repartition("anchor")
    return grouped.sortWithinPartitions("anchor", "text_key", "first").mapInArrow(run, "text_key long, `from` long, `to` long")


def counted_repeats(pieces: DataFrame, length: int, keep_first: bool = False) -> DataFrame:
    """The same spans as :func:`sorted_repeats`, run by run, by counting 128-bit hashes of the runs.

    For anchors with so many different surroundings that one task should not sort them.
    """
    begin = F.explode(F.sequence(F.lit(0), F.octet_length("piece") - length)).alias("begin")
    run = F.substring("piece", F.col("begin") + 1, F.lit(length))
    runs = pieces.select("text_key", "first", "piece", begin).select(
        F.xxhash64(run).alias("h1"), F.xxhash64(F.lit(1), run).alias("h2"), "text_key", F.expr("first + begin").alias("from")
    )
    first = F.min(F.struct("text_key", "from")).alias("one")
    repeated = runs.groupBy("h1", "h2").agg(F.count("*").alias("n"), first).where("n > 1")
    later = F.struct("text_key", "from") != F.col("one") if keep_first else F.lit(True)
    return runs.join(repeated, ["h1", "h2"]).where(later).select("text_key", "from", (F.col("from") + length).alias("to"))


def merged_spans(spans: DataFrame) -> DataFrame:
    """``text_key`` and its ``spans``, ascending and apart from each other."""
    ordered = Window.partitionBy("text_key").orderBy("from", "to")
    reach = F.max("to").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("new", F.coalesce((F.col("from") > reach).cast("int"), F.lit(1))).withColumn(
        "span", F.sum("new").over(ordered)
    )
    joined = numbered.groupBy("text_key", "span").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    return joined.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("from", "to"))).alias("spans"))


def repeated_spans(texts: DataFrame, length: int, keep_first: bool = False, most_sorted: int = 1000) -> DataFrame:
    """Spans of every text (``text_key``, ``text``) whose runs of ``length`` bytes occur elsewhere too.

    With ``keep_first`` one occurrence of each run is left out, the first by ``text_key`` and place.
    """

    def start() -> Callable[[str], Iterator[tuple]]:
        return lambda text: stretches(text.encode(), length)

    added = "anchor long, stretch long, first long, last long, offset long"
    found = shared_table(map_texts(texts, added, start), "passage-anchors")
    # written, so that the join reads both sides as they are shuffled and can split a frequent anchor
    shared = shared_table(found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "shared-anchors")
    live = shared_table(found.join(shared.select("anchor"), "anchor"), "repeated-anchors")
    drop_tables(found, shared)
    classes = live.groupBy("anchor", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "first", "last", "offset")).alias("one")
    )
    classes = shared_table(classes, "passage-classes")
    later = F.struct("text_key", "first", "last", "offset") != F.col("one") if keep_first else F.lit(True)
    whole = live.join(classes.where("n > 1").select("anchor", "stretch", "one"), ["anchor", "stretch"]).where(later).select(
        "text_key", F.col("first").alias("from"), (F.col("last") + length).alias("to")
    )

    several = classes.groupBy("anchor").agg(F.count("*").alias("n_classes")).where("n_classes > 1")
    wanted = (
        classes.join(several, "anchor")
        .select("one.text_key", F.struct("anchor", "n_classes", "one.first", "one.last", "one.offset").alias("at"))
        .groupBy("text_key")
        .agg(F.collect_list("at").alias("places"))
    )

    def cut() -> Callable[[str, list[dict]], Iterator[tuple]]:
        def pieces_of(text: str, places: list[dict]) -> Iterator[tuple]:
            own = text.encode()
            for at in places:
                piece = own[at["first"] : at["last"] + length]
                yield at["anchor"], at["n_classes"], at["first"], at["offset"], piece

        return pieces_of

    # what is joined to the texts grows with them, so it is never broadcast
    ones = texts.join(wanted.hint("merge"), "text_key").dropDuplicates(["text_key"])
    added = "anchor long, n_classes long, first long, offset long, piece binary"
    pieces = shared_table(map_texts(ones, added, cut, using="places", flush=5000), "passage-pieces")
    few = F.col("n_classes") <= most_sorted
    partly = sorted_repeats(pieces.where(few), length, keep_first).unionByName(counted_repeats(pieces.where(~few), length, keep_first))
    spans = shared_table(merged_spans(whole.unionByName(partly).distinct()), "repeated-spans")
    drop_tables(live, classes, pieces)
    return spans


def drop_repeated_passages(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 400, keep_first: bool = False
) -> DataFrame:
    """``row`` (the given columns), ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes ``kept`` of every document.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else, in the same
    document or another; overlapping repeats count. Texts are UTF-8 bytes, null is empty, repeated
    rows are separate documents. ``kept`` may begin or end within a character. With ``keep_first`` one
    occurrence of every repeated string stays; equal documents keep the same ones.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"passages must have at least {2 * ANCHOR} bytes")
    rows = with_row(docs, id_col, text_col)
    spans = repeated_spans(rows.select("text_key", "text"), length, keep_first)
    size = F.octet_length("text").cast("long")
    cuts = F.coalesce("spans", F.array().cast("array<struct<from: bigint, to: bigint>>"))
    before = F.concat(F.array(F.lit(0).cast("long")), F.transform("cuts", lambda s: s["to"]))
    after = F.concat(F.transform("cuts", lambda s: s["from"]), F.array(size))
    gaps = F.arrays_zip(before.alias("a"), after.alias("b"))
    own = F.col("text").cast("binary")
    piece = lambda gap: F.substring(own, (gap["a"] + 1).cast("int"), (gap["b"] - gap["a"]).cast("int"))
    kept = F.aggregate(gaps, F.lit(b""), lambda done, gap: F.concat(done, piece(gap)))
    return (
        rows.join(spans.hint("merge"), "text_key", "left")
        .withColumn("cuts", cuts)
        .select(
            "row",
            size.alias("n_bytes"),
            F.aggregate("cuts", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"]).alias("n_removed"),
            F.size("cuts").cast("long").alias("n_spans"),
            F.when(F.size("cuts") == 0, own).otherwise(kept).alias("kept"),
        )
    )
