"""Exact similarity join of documents on their sets of word shingles, down to linked components.

The space of shingle hashes is cut into segments. Two sets above the threshold differ in few
shingles, so that one of their segments is equal, or nearly so: segments are indexed by their hash,
in short sets also with one shingle left out. Sets without a relation may agree in segments that hold
next to nothing, so there are more segments than needed, and every set leaves out its lightest ones.
Documents that share an index entry form a group.

Groups may be large, so their pairs are never listed. Every member is first compared with the most
typical one, the hub, which joins most near copies into components. Only members of different
components are then compared further: by small sketches in blocks of bounded size, and exactly
where a sketch leaves a link possible.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from agroclimate.llm.common import (
    WordCodes, drop_tables, hash_map, in_map, map_texts, possible_rows, same_document, shared_maps, shared_table,
    with_row,
)
from agroclimate.llm.components import smallest_members


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class Shingler:
    """Sorted hashes of the distinct runs of ``width`` words; a shorter text is one run."""

    def __init__(self, width: int):
        self.width = width
        self.codes = WordCodes(lambda words: map(xxhash.xxh3_64_intdigest, words))

    def __call__(self, text: str) -> np.ndarray:
        words = np.array(self.codes(text.encode().lower().split()), np.uint64)
        width = min(self.width, len(words))
        if not width:
            return words
        runs = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            runs = mix(runs) + words[k : len(words) - width + 1 + k]
        return np.unique(mix(runs))


@lru_cache(None)
def band_edges(percent: int) -> list[int]:
    """Set sizes at which bands begin; sets above the threshold lie in one band or in neighbouring ones."""
    edges = [1]
    while edges[-1] < 10**10:
        edges.append(edges[-1] * 100 // percent + 1)
    return edges


@lru_cache(None)
def allocation(band: int, percent: int) -> tuple[int, int, int]:
    """How many segments are indexed whole, how many also with one shingle left out, and how many are spare.

    Sets that meet in ``band`` differ in at most ``most`` shingles. A whole segment withstands none of
    them and a segment with one left out withstands one, so whole + 2 * reduced must exceed ``most``.
    Of these choices the one with the lowest cost is taken: index entries, and chance meetings that
    become rarer with the length of a segment.

    With ``spare`` more segments, that many more are equal in both sets. Each set may then leave out its
    ``spare`` lightest: the heaviest of the equal segments is in neither choice.
    """
    top = band_edges(percent)[band + 1] - 1
    most = 2 * top * (100 - percent) // (100 + percent)

    if not most:
        return 1, 0, 0

    def cost(reduced: int) -> float:
        whole = max(0, most + 1 - 2 * reduced)
        length = top / (whole + reduced)
        return whole * (1 + 1e6 * 0.1**length) + reduced * (1 + length) * (1 + 1e6 * 0.1 ** (length - 1))

    reduced = min(range(most // 2 + 2), key=cost) if most < 12 else 0
    whole = max(0, most + 1 - 2 * reduced)
    return whole, reduced, -(-3 * whole // 5)


def index_entries(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Hashes under which a set is indexed, for its own band and for that of somewhat larger sets."""
    band = int(np.searchsorted(band_edges(percent), len(shingles), "right")) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))])
    found = []
    for meeting in (band, band + 1):
        whole, reduced, spare = allocation(meeting, percent)
        n = whole + reduced + spare
        if whole == 1 and not reduced:
            continue  # only equal sets could meet
        starts = np.array([(k << 64) // n for k in range(n)], np.uint64)
        at = np.append(np.searchsorted(shingles, starts), len(shingles))
        segment = sums[at[1:]] - sums[at[:-1]]
        salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(meeting << 32))
        # equal lengths in the order of their places, so that two sets rank equal segments alike
        heavy = reduced + np.argsort(np.diff(at[reduced:]), kind="stable")[spare:]
        indexed = np.append(np.arange(reduced), heavy)
        found.append(mix(segment ^ salt)[indexed])
        if reduced:
            own = np.arange(at[reduced])
            place = np.repeat(np.arange(reduced), np.diff(at[: reduced + 1]))
            found.append(mix((segment[place] - (sums[own + 1] - sums[own])) ^ salt[place]))
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


#: Least bytes of a brief sketch, which rules out most chance meetings.
BRIEF = 256
#: The largest shuffles are done one after the other in so many parts, which take less disk at a time.
PARTS = 4
MEMBERS = "array<struct<node: bigint, component: bigint, n: bigint, sketch: binary>>"


def parity_sketch(shingles: np.ndarray) -> bytes:
    """One bit per bucket: whether it holds an odd number of shingles. There are four buckets a shingle or more.

    Two sketches of one length differ in at most as many bits as their sets differ in shingles.
    """
    size = 1 << max(10, (4 * len(shingles) - 1).bit_length())
    counts = np.bincount((mix(shingles) % np.uint64(size)).view(np.int64), minlength=size)
    return np.packbits(counts & 1).tobytes()


def of_one_length(sketches: list[bytes], most: int | None = None) -> np.ndarray:
    """The sketches as rows of 64-bit words, longer ones folded to the length of the shortest, or to ``most`` bytes."""
    width = min(most or len(sketches[0]), *map(len, sketches))
    folded = (np.bitwise_xor.reduce(np.frombuffer(own, np.uint64).reshape(-1, width // 8)) for own in sketches)
    return np.stack(list(folded))


def possible_links(pairs: DataFrame, nodes: DataFrame, sketch: str, percent: int) -> DataFrame:
    """The ``pairs`` (``node``, ``hub`` and others) that their sizes and the column ``sketch`` allow to be linked."""
    schema = pairs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, *both = (batch.column(name).to_pylist() for name in ("n", "own", "its"))
            differing = (int(np.bitwise_count(np.bitwise_xor(*of_one_length(pair))).sum()) for pair in zip(*both))
            likely = [bits <= (100 - percent) * total // (100 + percent) for total, bits in zip(n, differing)]
            yield batch.select(schema.names).filter(pa.array(likely, pa.bool_()))

    own = nodes.select("node", F.col("n_shingles").alias("n1"), F.col(sketch).alias("own"))
    its = nodes.select(F.col("node").alias("hub"), F.col("n_shingles").alias("n2"), F.col(sketch).alias("its"))
    joined = pairs.join(own, "node").join(its, "hub").withColumn("n", F.col("n1") + F.col("n2"))
    return joined.select(*schema.names, "n", "own", "its").mapInArrow(run, schema)


def set_table(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``n_shingles``, two hashes of the whole set, its ``sketch``, a ``brief`` one, and index ``entries`` for every document."""

    def start() -> Callable[[str], list[tuple]]:
        shingler = Shingler(width)

        def row(text: str) -> list[tuple]:
            own = shingler(text)
            if not len(own):
                return [(0, 0, 0, b"", b"", [])]
            h1, h2 = (int(mix(own ^ np.uint64(s)).sum(dtype=np.uint64).view(np.int64)) for s in (1, 2))
            sketch = parity_sketch(own)
            # a bit for every shingle, or sketches of long texts would all look alike
            brief = of_one_length([sketch], max(BRIEF, len(sketch) // 4)).tobytes()
            return [(len(own), h1, h2, sketch, brief, index_entries(own, percent).view(np.int64))]

        return row

    return map_texts(docs, "n_shingles long, h1 long, h2 long, sketch binary, brief binary, entries array<bigint>", start)


def shared_entries(sets: DataFrame) -> DataFrame:
    """``key`` and ``node`` (``h1``) for the index entries that different sets share.

    Most entries belong to one set alone. A bitmap of the shared ones keeps them from being shuffled a second time.
    """

    def shared_keys(part: int) -> DataFrame:
        own = F.filter("entries", lambda key: F.pmod(key, F.lit(PARTS)) == part)
        entries = sets.select(F.explode(own).alias("key"), "h1")
        keys = entries.groupBy("key").agg(F.min("h1").alias("low"), F.max("h1").alias("high")).where("low != high")
        return shared_table(keys.select("key"), "shared-keys")

    tables = [shared_keys(part) for part in range(PARTS)]
    keys = reduce(DataFrame.unionByName, tables)
    shared = shared_maps(sets.sparkSession, hash_map(keys.withColumnRenamed("key", "hash")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (bitmap,) = shared()
        for batch in batches:
            found = batch.column("entries")
            own = found.flatten().to_numpy()
            node = np.repeat(batch.column("h1").to_numpy(), np.diff(found.offsets.to_numpy()))
            at = np.flatnonzero(in_map(bitmap, own.view(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(own[at]), pa.array(node[at])], ["key", "node"])

    members = sets.select("entries", "h1").mapInArrow(run, "key long, node long").join(keys, "key", "left_semi").distinct()
    members = shared_table(members, "shared-entries")
    drop_tables(*tables)
    return members


def shared_groups(members: DataFrame) -> DataFrame:
    """``key``, ``node`` and ``size`` for the groups of two or more; one of those with equal members."""
    groups = members.groupBy("key").agg(
        F.count("*").alias("size"), F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("all")
    )
    one = groups.where("size > 1").groupBy("size", "all").agg(F.min("key").alias("key"))
    return members.join(one.select("key", "size"), "key")


def hub_pairs(groups: DataFrame) -> DataFrame:
    """``node`` and ``hub`` for every group: the member that shares most with others. ``is_first`` marks a node's best hub.

    All steps are maxima, sums and joins, so a key with very many members is summed up early and
    may be split over tasks.
    """
    weight = groups.groupBy("node").agg(F.sum(F.log2("size")).alias("weight"))
    hubs = groups.join(weight, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("best"))
    pairs = groups.join(hubs, "key").where("node != best.node").groupBy("node", "best").agg(F.lit(1).alias("n"))
    first = pairs.groupBy("node").agg(F.max("best").alias("top"))
    return pairs.join(first, "node").select("node", F.col("best.node").alias("hub"), (F.col("best") == F.col("top")).alias("is_first"))


def verified_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``node``, ``hub`` whose sets of ``shingles`` reach the threshold, as ``a``, ``b``."""
    # the sets are long, so those without a pair go before any shuffle
    own = sets.join(pairs.select("node").distinct(), "node", "left_semi").select("node", F.col("shingles").alias("own"))
    hub = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("its")).join(pairs.select("hub").distinct(), "hub", "left_semi")
    common = F.size(F.array_intersect("own", "its"))
    enough = 100 * common >= percent * (F.size("own") + F.size("its") - common)
    return pairs.join(own, "node").join(hub, "hub").where(enough).select(F.col("node").alias("a"), F.col("hub").alias("b"))


def close_members(members: pa.StructArray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different components that size and sketch allow to be linked."""
    node, component, n = (members.field(k).to_numpy() for k in range(3))
    bits = of_one_length(members.field(3).to_pylist())
    left, right = [], []
    for i in range(len(node) - 1):
        rest = np.flatnonzero(component[i + 1 :] != component[i]) + i + 1
        most = (100 - percent) * (n[rest] + n[i]) // (100 + percent)
        rest = rest[np.bitwise_count(bits[rest] ^ bits[i]).sum(1, dtype=np.int64) <= most]
        left.append(np.full(len(rest), node[i]))
        right.append(node[rest])
    return np.concatenate(left), np.concatenate(right)


def open_pairs(groups: DataFrame, nodes: DataFrame, found: DataFrame, percent: int, block: int = 1000) -> DataFrame:
    """Pairs ``node``, ``hub`` that may still link two components within a group.

    ``found`` names the component of the nodes linked so far. The largest component of
    a group is its main one, whose members need no comparison with each other. All others are compared
    by sketch, in blocks of about ``block`` members a side, so that no task holds a whole group.
    """
    known = nodes.join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.col("n_shingles").alias("n"), F.col("brief").alias("sketch")
    )
    labelled = groups.where("size > 2").join(known.select("node", "component"), "node")
    parts = labelled.groupBy("key", "component").agg(F.count("*").alias("n_part"))
    mains = parts.groupBy("key").agg(
        F.max(F.struct("n_part", "component")).alias("main"), F.sum("n_part").alias("size"), F.count("*").alias("n_parts")
    )
    mains = mains.where("n_parts > 1").select(
        "key",
        F.col("main.component").alias("main"),
        F.ceil((F.col("size") - F.col("main.n_part")) / block).cast("int").alias("others"),
        F.ceil(F.col("main.n_part") / block).cast("int").alias("mains"),
    )
    is_main = F.col("component") == F.col("main")
    spread = F.xxhash64("node", F.lit("block"))
    own = F.when(is_main, F.col("others") + F.pmod(spread, "mains")).otherwise(F.pmod(spread, "others"))
    last = F.when(is_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
    placed = (
        labelled.drop("size")
        .join(mains, "key")
        .select("key", "node", own.cast("int").alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
        .select("key", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .withColumn("part", F.pmod(F.xxhash64("key", "low", "high"), F.lit(PARTS)))
    )
    placed = shared_table(placed, "placed-members")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch.column(0):
                if len(cell.values) > 1:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, close_members(cell.values, percent))], ["node", "hub"])

    def close_pairs(part: int) -> DataFrame:
        cells = (
            placed.where(F.col("part") == part)
            .join(known, "node")
            .groupBy("key", "low", "high")
            .agg(F.collect_list(F.struct("node", "component", "n", "sketch")).cast(MEMBERS).alias("members"))
            .select("members")
        )
        return shared_table(cells.mapInArrow(run, "node long, hub long").distinct(), "close-pairs")

    return reduce(DataFrame.unionByName, map(close_pairs, range(PARTS))).distinct()


def joined_components(pairs: DataFrame, found: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The components ``found`` so far (``node``, ``component``), joined where one of the ``pairs`` reaches the threshold.

    Of the pairs between two components one is tried first, then eight, then all that are still open: most near copies are
    joined by the first, and no pair inside a component has to be compared. New links are added to the components
    themselves, not to all links before, so that each turn takes few jobs.
    """
    for tried in (1, 8, None):
        known = found.select(F.col("node").alias("hub"), F.col("component").alias("its"))
        own, its = F.coalesce("component", "node"), F.coalesce("its", "hub")
        labelled = pairs.join(found, "node", "left").join(known, "hub", "left")
        still = labelled.where(own != its).select("node", "hub", F.least(own, its).alias("low"), F.greatest(own, its).alias("high"))
        if tried:
            turn = F.row_number().over(Window.partitionBy("low", "high").orderBy(F.xxhash64("node", "hub")))
            still = still.withColumn("turn", turn).where(F.col("turn") <= tried)
        still = shared_table(still.select("node", "hub"), "open-pairs")
        if still.isEmpty():
            break
        pairs = pairs.join(still, ["node", "hub"], "left_anti")
        links = verified_links(still, shingles, percent)
        found = smallest_members(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))
    return found


def similar_components(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = 3, percent: int = 90
) -> DataFrame:
    """Per document ``doc``, ``text_key``, ``n_shingles``, ``component`` and ``component_id``.

    Words are separated by ASCII white space and A-Z are lower-cased. Documents are linked if their
    sets of ``width``-word shingles have a Jaccard similarity of at least ``percent`` %; the component
    is the smallest id reachable by links. Texts without words are linked with nothing and are their
    own component. Every row gets a row; one without an id takes part, but lends no name to a component.
    Where ids repeat, components may share a name; ``component`` tells them apart (null: a text without words).
    """
    texts = with_row(docs, id_col, text_col).select("doc", "text_key", "text")
    indexed = shared_table(set_table(texts, width, percent), "shingle-sets")
    sets = shared_table(indexed.drop("sketch", "brief", "entries"), "document-sets")
    equal = ["n_shingles", "h1", "h2"]
    classes = indexed.where("n_shingles > 0").groupBy(*equal)
    nodes = shared_table(
        classes.agg(
            F.min("doc").alias("least"),
            F.min(F.struct("doc", "text_key")).alias("one"),
            *(F.first(name).alias(name) for name in ("sketch", "brief")),
        ).withColumnRenamed("h1", "node"),
        "distinct-sets",
    )
    members = shared_entries(indexed)
    drop_tables(indexed)
    groups = shared_table(shared_groups(members), "similar-groups")
    drop_tables(members)

    def start() -> Callable[[str], list[tuple]]:
        shingler = Shingler(width)
        return lambda text: [(shingler(text).view(np.int64),)]

    def shingles_of(pairs: DataFrame) -> DataFrame:
        """The sets of all nodes in ``pairs``; sets are long, so those of other nodes are never written."""
        paired = pairs.select("node").union(pairs.select("hub")).distinct()
        # written, so that the join knows its size and moves no text for a few nodes
        ones = shared_table(nodes.join(paired, "node", "left_semi").select("node", "one.*"), "paired-nodes")
        near = possible_rows(texts, "text_key", ones)
        held = near.join(ones, same_document(near, ones)).select("node", "text").dropDuplicates(["node"])
        found = shared_table(map_texts(held, "shingles array<bigint>", start), "candidate-shingles")
        drop_tables(ones)
        return found

    def likely(pairs: DataFrame) -> DataFrame:
        few = shared_table(possible_links(pairs, nodes, "brief", percent), "possible-links")
        found = shared_table(possible_links(few, nodes, "sketch", percent), "possible-links")
        drop_tables(few)
        return found

    pairs = shared_table(hub_pairs(groups), "hub-pairs")
    near_hub = likely(pairs)
    drop_tables(pairs)
    shingles = shingles_of(near_hub)
    found = smallest_members(verified_links(near_hub.where("is_first"), shingles, percent))
    found = joined_components(near_hub.where("NOT is_first").select("node", "hub"), found, shingles, percent)
    drop_tables(shingles)
    pairs = likely(open_pairs(groups, nodes, found, percent))
    drop_tables(groups)
    shingles = shingles_of(pairs)
    found = joined_components(pairs, found, shingles, percent)
    drop_tables(shingles)

    joined = nodes.join(found, "node", "left").withColumn("c", F.coalesce("component", "node"))
    names = joined.groupBy("c").agg(F.min("least").alias("component_id"))
    named = joined.join(names, "c").select("n_shingles", F.col("node").alias("h1"), "h2", F.col("c").alias("component"), "component_id")
    return sets.join(named, equal, "left").select(
        "doc", "text_key", "n_shingles", "component", F.coalesce("component_id", "doc").alias("component_id")
    )


def one_per_component(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **rule) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the row with the smallest id stays.

    Of repeated rows one stays. Rows without an id go if they resemble a row with one, and else stay, as
    do texts without words. ``rule``: see :func:`similar_components`.
    """
    found = similar_components(docs, id_col=id_col, text_col=text_col, **rule)
    named = F.when(F.col("doc").isNotNull(), F.struct("doc", "text_key"))
    unlinked = F.when(F.col("component").isNull(), named)
    kept = found.where("component_id IS NOT NULL").groupBy("component", unlinked).agg(F.min(named).alias("one"))
    rows = with_row(docs, id_col, text_col).select("row", "doc", "text_key")
    first = rows.join(kept.select("one.*").distinct(), ["doc", "text_key"]).dropDuplicates(["doc", "text_key"])
    nameless = found.where("component_id IS NULL").select("text_key").distinct()
    others = rows.where("doc IS NULL").join(nameless, "text_key", "left_semi")
    return first.select("row.*").unionByName(others.select("row.*"))
