"""Phrases whose words occur together more often than their frequency explains, mined after Toivonen.

Words are counted in all texts. A sample of the texts then proposes phrases; those that it lacks although all
their parts are proposed are its negative border. One pass over all texts counts proposals and border. A
phrase of the border that proves frequent was missed by the sample, and may be part of longer ones
that nobody counted: it joins the proposals, and another pass counts what this adds, until nothing is missed.

The proposals reach the tasks as a bitmap of fixed size. Phrases that share a bit with one are
counted too, which costs time and changes no count. Nearly all phrases of that pass are rare: it counts
short hashes first, and then the phrases themselves where the hash is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from agroclimate.llm.common import LARGE_ROWS, drop_tables, hash_map, in_map, shared_maps, shared_table

BREAK = b"\xff"  # stands for marks and line ends between pieces; never part of UTF-8
CLEAN = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", BREAK * 10 + b" ")
CODED = "lang string, sampled boolean, words string, counts array<long>, codes binary"


def parts_of(text: bytes, size: int) -> Iterator[bytes]:
    """``text`` in parts of about ``size`` bytes, cut between pieces only."""
    start = 0
    while len(text) - start > size and (at := text.find(BREAK, start + size)) > 0:
        yield text[start:at]
        start = at + 1
    yield text[start:]


def code_words(texts: list[bytes]) -> tuple[str, np.ndarray, bytes]:
    """The distinct words of ``texts``, their counts, and the texts as numbers of words (-1 between pieces)."""
    tokens = BREAK.join([b"", *texts]).replace(BREAK, b" %b " % BREAK).split()
    coded = pa.array(tokens, pa.binary()).dictionary_encode()
    codes = coded.indices.to_numpy() - 1
    words = b" ".join(coded.dictionary.to_pylist()[1:]).decode()
    return words, np.bincount(codes + 1)[1:], codes.astype(np.int32).tobytes()


def coded_texts(docs: DataFrame, lang_col: str, text_col: str, one_in: int, block_bytes: int) -> DataFrame:
    """The words of all texts in blocks of one language each, apart for the texts in the sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, bool], list[bytes]] = {}
        size = 0

        def blocks() -> Iterator[pa.RecordBatch]:
            for (lang, sampled), texts in held.items():
                row = (lang, sampled, *code_words(texts))
                yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], ["lang", "sampled", "words", "counts", "codes"])
            held.clear()

        for batch in batches:
            for lang, sampled, text in zip(*(column.to_pylist() for column in batch.columns)):
                for part in parts_of(text.encode().lower().translate(CLEAN), block_bytes):
                    held.setdefault((lang, sampled), []).append(part)
                    size += len(part)
                    if size >= block_bytes:
                        yield from blocks()
                        size = 0
        yield from blocks()

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    return docs.select(lang.alias("l"), (F.xxhash64(text) % one_in == 0).alias("s"), text.alias("t")).mapInArrow(run, CODED)


def word_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))


def extend(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    return (phrase ^ (phrase >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word


def spread(phrases: np.ndarray) -> np.ndarray:
    """Hashes of phrases with their bits mixed, as the map of proposals needs them."""
    return (phrases ^ (phrases >> np.uint64(29))) * np.uint64(0xD1342543DE82EF95)


def phrase_hashes(phrases: pa.Array) -> np.ndarray:
    """Hashes of phrases given as words with a space between."""
    split = pc.split_pattern(phrases, " ")
    words = split.flatten().dictionary_encode()
    own = word_hashes(words.dictionary)[words.indices.to_numpy()]
    first = np.cumsum(size := pc.list_value_length(split).to_numpy()) - size
    found = own[first]
    for k in range(1, size.max(initial=0)):
        longer = np.flatnonzero(size > k)
        found[longer] = extend(found[longer], own[first[longer] + k])
    return found


def phrase_map(phrases: DataFrame) -> np.ndarray:
    """The bitmap of the column ``phrase``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(spread(phrase_hashes(batch.column(0))).view(np.int64))], ["hash"])

    return hash_map(phrases.select("phrase").mapInArrow(run, "hash long"))


def inside(bitmap: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    return in_map(bitmap, spread(phrases))


def block_phrases(
    words: pa.Array, codes: np.ndarray, longest: int, proposed: np.ndarray, counted: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Size, places, hashes and ``known`` of all phrases to count in one block: see :func:`count_phrases`."""
    own = np.append(word_hashes(words), np.uint64(0))[codes]
    phrase, is_in = own, inside(proposed, own) & (codes >= 0)
    was_in = is_in
    for size in range(2, min(longest, len(codes)) + 1):
        phrase = extend(phrase[:-1], own[size - 1 :])
        wanted, known = is_in[:-1] & is_in[1:], inside(proposed, phrase)
        is_in = wanted & known
        if counted is not None:
            before = was_in[:-1] & was_in[1:]
            wanted, was_in = wanted & ~before, before & inside(counted, phrase)
        at = np.flatnonzero(wanted)
        yield size, at, phrase[at], known[at]


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, pa.Array, np.ndarray]]:
    """Language, distinct words and numbers of words of every block."""
    for batch in batches:
        for lang, words, codes in zip(*batch.columns):
            yield lang, pc.split_pattern(words, " ").values, np.frombuffer(codes.as_buffer(), np.int32)


def in_language(lang: pa.Scalar, phrases: np.ndarray) -> np.ndarray:
    """Hashes of phrases that differ between languages."""
    return spread(phrases ^ np.uint64(xxhash.xxh3_64_intdigest(lang.as_py())))


def frequent_map(coded: DataFrame, longest: int, proposed: np.ndarray, least: int) -> np.ndarray:
    """A bitmap with all phrases found ``least`` times or more whose parts are ``proposed``, and with few others.

    It counts the first 32 bits of their hashes, which take far less room in a shuffle than the phrases.
    """
    shared = shared_maps(coded.sparkSession, proposed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (proposed,) = shared()
        for lang, words, codes in blocks_of(batches):
            for _, _, phrases, _ in block_phrases(words, codes, longest, proposed):
                short = (in_language(lang, phrases) >> np.uint64(32)).astype(np.uint32)
                found, n = np.unique(short, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int32)), pa.array(n)], ["short", "n"])

    counts = coded.select("lang", "words", "codes").mapInArrow(run, "short int, n long").groupBy("short").agg(F.sum("n").alias("n"))
    frequent = shared_table(counts.where(F.col("n") >= least).select("short"), "frequent-hashes")
    bitmap = hash_map(frequent.select(F.shiftleft(F.col("short").cast("long"), 32).alias("hash")))
    drop_tables(frequent)
    return bitmap


def count_phrases(
    coded: DataFrame, longest: int, proposed: np.ndarray, counted: np.ndarray | None = None, frequent: np.ndarray | None = None
) -> DataFrame:
    """Count all phrases whose parts, one word shorter, are ``proposed``, but for those that ``counted`` admitted before.

    With ``frequent``, a map of :func:`frequent_map`, phrases outside it are left out.
    Returns ``lang``, ``phrase``, its count ``f`` and whether it is ``known`` as a proposal.
    """
    shared = shared_maps(coded.sparkSession, proposed, counted, frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposed, counted, frequent = shared()
        for lang, words, codes in blocks_of(batches):
            for size, at, phrases, known in block_phrases(words, codes, longest, proposed, counted):
                if frequent is not None:
                    kept = in_map(frequent, in_language(lang, phrases))
                    at, phrases, known = at[kept], phrases[kept], known[kept]
                _, first, n = np.unique(phrases, return_index=True, return_counts=True)
                parts = [words.take(pa.array(codes[at[first] + k])) for k in range(size)]
                columns = [pa.repeat(lang, len(n)), pc.binary_join_element_wise(*parts, " "), pa.array(n), pa.array(known[first])]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "f", "known"])

    found = coded.select("lang", "words", "codes").mapInArrow(run, "lang string, phrase string, f long, known boolean")
    return found.groupBy("lang", "phrase", "known").agg(F.sum("f").alias("f"))


def frequent_phrases(coded: DataFrame, proposed: np.ndarray, least: int, longest: int) -> DataFrame:
    """All phrases of two to ``longest`` words found ``least`` times or more, whatever is ``proposed`` beside their words."""
    found, counted = None, None
    likely = frequent_map(coded, longest, proposed, least)
    while True:
        counts = count_phrases(coded, longest, proposed, counted, likely).where(F.col("f") >= least)
        latest = shared_table(counts.withColumn("size", F.size(F.split("phrase", " "))), "frequent-phrases")
        found = found.unionByName(latest) if found else latest
        missed = latest.where(~F.col("known") & (F.col("size") < longest))
        if missed.isEmpty():
            return found
        # what a later pass adds is little, and counted as it is
        counted, proposed, likely = proposed, proposed | phrase_map(missed), None


def words_of(phrase: str, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def score_cuts(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """``a``, ``l``, ``r`` and ``score`` of the cut that scores lowest, for every phrase."""
    after = F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", "size", F.col("f").alias("a"), after).select(
        "lang", "phrase", "a", "k",
        words_of("phrase", F.lit(1), F.col("k")).alias("first"),
        words_of("phrase", F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"),
    )
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr("(2000000 * cast(a AS decimal(20, 0))) DIV (cast(l AS decimal(20, 0)) + r)")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def covering_counts(phrases: DataFrame) -> DataFrame:
    """``longer``: the count of the most frequent longer phrase around each ``phrase``."""
    sizes = F.sequence(F.lit(2), F.col("size") - 1)
    inner = F.flatten(F.transform(sizes, lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda start: words_of("phrase", start, n)
    )))
    return phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(
        F.max("f").alias("longer")
    )


def collocations(
    docs: DataFrame,
    *,
    lang_col: str = "lang",
    text_col: str = "text",
    least: int = 30,
    longest: int = 4,
    top: int = 2000,
    covered: int = 80,
    one_in: int = 8,
    block_bytes: int = 4_000_000,
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A-Z are lower-cased; phrases of two to ``longest`` words lie between marks and line ends and occur
    ``a`` >= ``least`` times, overlaps included. Cut in two, their parts occur ``l`` and ``r`` times, and the score is twice
    a million times a / (l + r) at the cut where it is lowest. A phrase goes if a longer one around it
    has ``covered`` % of its count. ``n`` counts all words of the language. Equal scores are ordered by count,
    then by phrase. Null texts are empty, a null language is ``und``, and repeated rows count
    each time. One text in ``one_in`` is in the sample; any choice gives the same result.
    """
    blocks = coded_texts(docs, lang_col, text_col, one_in, block_bytes)
    coded = shared_table(blocks, "coded-texts", compression="zstd", **LARGE_ROWS)
    counts = coded.select("lang", F.inline(F.arrays_zip(F.split("words", " ").alias("phrase"), "counts"))).groupBy("lang", "phrase")
    every = shared_table(counts.agg(F.sum("counts").alias("f")), "word-counts")
    words = every.where(F.col("f") >= least)

    common = phrase_map(words)
    sample = frequent_phrases(coded.where("sampled"), common, max(2, least // (2 * one_in)), longest - 1)
    found = frequent_phrases(coded, common | phrase_map(sample), least, longest).select("lang", "phrase", "size", "f")

    scored = score_cuts(found, words.unionByName(found.where(F.col("size") < longest).select("lang", "phrase", "f")))
    hidden = 100 * F.col("longer").cast("decimal(20,0)") >= covered * F.col("a").cast("decimal(20,0)")
    kept = scored.join(covering_counts(found), ["lang", "phrase"], "left").where(~F.coalesce(hidden, F.lit(False)))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    first = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    totals = every.groupBy("lang").agg(F.sum("f").alias("n"))
    return first.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
