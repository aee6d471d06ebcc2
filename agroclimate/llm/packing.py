"""Packing of tokenized documents into sequences of a fixed length.

The plan is made from the histogram of piece lengths, which has at most ``capacity`` entries
however large the corpus is; the pieces themselves are numbered and placed by Spark.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from agroclimate.llm.common import WordCodes, kept_between_tasks, map_texts, shared_table

#: Visible characters of the Latin blocks and of general punctuation.
LATIN = re.compile("[!-~\u00a1-\u024f\u2010-\u2027\u2030-\u205e]+")
#: Splits text into contractions, runs of letters, single digits and runs of other characters.
LETTER_RUNS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same for lower-cased ``LATIN`` words, with the line ends between them.
LATIN_RUNS = re.compile(r"[^\W\d_²³¹¼-¾]+|\n|'s|'t|'re|'ve|'m|'ll|'d|[\d²³¹¼-¾]|(?:[^\w\s]|_)+")
#: Stands between the ids of two words; no id has these bytes.
WORD_END = b"\xff" * 4
#: Bytes that byte-level vocabularies do not write as the character of the same number, but from U+0100 on.
HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_NAMES = {byte: 0x100 + k for k, byte in enumerate(HIDDEN_BYTES)}


class WordTokenizer:
    """Ids of single words, four bytes each, as the tokenizer gives them.

    New words mostly differ from known ones in case and punctuation. Where a tokenizer lowers case, splits
    by ``LETTER_RUNS`` and maps bytes, Latin words are therefore split first, and its model sees each
    distinct part once. All other words, and those of other tokenizers, go through it as they are.
    """

    def __init__(self, tokenizer: str):
        self.encoder = Tokenizer.from_str(tokenizer)
        self.has_parts = self._splits_letter_runs(json.loads(tokenizer))
        self.model = self.encoder.model
        self.parts = WordCodes(lambda parts: map(self._encode_part, parts))

    @staticmethod
    def _splits_letter_runs(spec: dict) -> bool:
        match spec:
            case {
                "normalizer": {
                    "normalizers": [
                        {"type": "NFC"},
                        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                        {"type": "Lowercase"},
                    ]
                },
                "pre_tokenizer": {
                    "pretokenizers": [
                        {"type": "Split", "pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
                    ]
                },
                "added_tokens": added,
            }:
                return pattern == LETTER_RUNS and all(token["content"].startswith("<|") for token in added)
        return False

    def _encode_part(self, part: str) -> bytes:
        if part == "\n":
            return WORD_END
        shown = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_NAMES)
        return b"".join(token.id.to_bytes(4, "little") for token in self.model.tokenize(shown))

    def __call__(self, words: list[bytes]) -> Iterable[bytes]:
        texts = [word.decode() for word in words]
        if not self.has_parts:
            return self._encode_whole(texts)
        latin = [text for text in texts if LATIN.fullmatch(text) and "<|" not in text]
        # these characters are composed already, so that only their case is left to normalise
        parts = self.parts(LATIN_RUNS.findall("\n".join(latin).lower()))
        found = dict(zip(latin, b"".join(parts).split(WORD_END)))
        whole = [text for text in texts if text not in found]
        found.update(zip(whole, self._encode_whole(whole)))
        return map(found.__getitem__, texts)

    def _encode_whole(self, texts: list[str]) -> Iterator[bytes]:
        for word in self.encoder.encode_batch_fast(texts, add_special_tokens=False):
            yield b"".join(i.to_bytes(4, "little") for i in word.ids)


def new_codes(tokenizer: str) -> WordCodes:
    return WordCodes(WordTokenizer(tokenizer))


def word_codes(tokenizer: str) -> WordCodes:
    """Ids by word, kept for the next tasks of a process."""
    return kept_between_tasks(new_codes, tokenizer)


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, *, id_col: str, text_col: str, capacity: int, end_id: int
) -> DataFrame:
    """Token ids of every document with ``end_id`` appended, cut into pieces of at most ``capacity``.

    White space separates tokens in this vocabulary, so a word's ids are the same in every text and
    are looked up once. ``part`` is the task and ``nth`` numbers its pieces of one length from 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(4, "little")

    def start() -> Callable[[str], Iterator[tuple]]:
        codes, part, seen = word_codes(model.value), TaskContext.get().partitionId(), Counter()

        def pieces(text: str) -> Iterator[tuple]:
            ids = b"".join(codes(text.encode().split())) + end
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[at : at + 4 * capacity]
                length = len(own) // 4
                yield piece, at // 4, length, zlib.crc32(own), part, seen[length]
                seen[length] += 1

        return pieces

    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    return map_texts(source, "piece int, start long, length long, ids_crc32 long, part int, nth long", start)


class Stock:
    """Lengths still to place, with their counts; finds lengths that together fill a gap exactly."""

    def __init__(self, counts: dict[int, int]):
        self.counts = Counter({length: n for length, n in counts.items() if n > 0})
        self.lengths = sorted(self.counts)

    def has(self, *lengths: int) -> bool:
        return all(self.counts.get(length, 0) >= n for length, n in Counter(lengths).items())

    def take(self, lengths: list[int], times: int) -> None:
        for length in lengths:
            self.counts[length] -= times
        for length in set(lengths):
            if not self.counts[length]:
                del self.counts[length]
                self.lengths.remove(length)

    def largest_first(self, gap: int) -> Iterator[int]:
        return iter(self.lengths[: bisect_right(self.lengths, gap)][::-1])

    def exact(self, gap: int) -> list[int] | None:
        """One, two or three lengths with the sum ``gap``, looked up by the complement of the rest."""
        if self.has(gap):
            return [gap]
        for a in self.largest_first(gap - 1):
            if 2 * a < gap:
                break
            if self.has(a, gap - a):
                return [a, gap - a]
        for a in self.largest_first(gap - 2):
            if 3 * a < gap:
                break
            for b in self.largest_first(min(a, gap - a - 1)):
                if 2 * b < gap - a:
                    break
                if self.has(a, b, gap - a - b):
                    return [a, b, gap - a - b]
        return None


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths and how many sequences use each; together they place every count.

    Each sequence starts with the largest length left. Its gap is filled exactly by one to three
    others if possible, else by the largest that fits, and so on. A pattern is repeated as long as
    all of its lengths last, so the work depends on the number of distinct lengths only.
    """
    stock, patterns = Stock(counts), []
    while stock.lengths:
        pattern = [stock.lengths[-1]]
        stock.counts[pattern[0]] -= 1
        gap = capacity - pattern[0]
        taken = Counter(pattern)
        while gap > 0:
            fill = stock.exact(gap)
            if fill is None:
                fit = next((x for x in stock.largest_first(gap) if stock.counts[x] > 0), None)
                fill = [] if fit is None else [fit]
            if not fill:
                break
            for length in fill:
                stock.counts[length] -= 1
            pattern += fill
            taken.update(fill)
            gap -= sum(fill)
        for length, n in taken.items():
            stock.counts[length] += n
        times = min(stock.counts[length] // n for length, n in taken.items())
        stock.take(pattern, times)
        patterns.append((pattern, times))
    return patterns


def placement_plan(patterns: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """``(length, first_rank, end_rank, first_sequence, offset)``: where the pieces of a length go, by rank."""
    plan, placed, sequence = [], Counter(), 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            plan.append((length, placed[length], placed[length] + times, sequence, offset))
            placed[length] += times
            offset += length
        sequence += times
    return plan


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the JSON text of a tokenizer that drops white space. Returns per piece the id,
    ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. Only documents
    longer than a sequence are cut. A null or empty text is the single token ``end_id``; repeated
    rows are placed one by one. No documents give no rows.
    """
    spark = docs.sparkSession
    pieces = shared_table(
        tokenized_pieces(docs, tokenizer, id_col=id_col, text_col=text_col, capacity=capacity, end_id=end_id), "pieces"
    )
    totals = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in totals.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        placement_plan(pack_lengths(counts, capacity)),
        "length long, first_rank long, end_rank long, first_sequence long, offset long",
    )
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    ranked = pieces.join(bases, ["part", "length"]).withColumn("rank", F.col("base") + F.col("nth"))
    inside = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    # the plan has a few entries per distinct length, of which there are at most ``capacity``
    placed = ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"]) & inside)
    return placed.select(
        F.col("doc").alias(id_col),
        "piece",
        "start",
        ranked["length"],
        "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        "offset",
    )
