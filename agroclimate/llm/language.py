"""Scores documents by how much more a target language model expects them than a background model.

Both models predict every word from the one before it, over one vocabulary: the words and word pairs of the
whole corpus. Documents are handled in blocks: each block sends its distinct n-grams once, to the part of
the hash space they belong to, and gets their counts over all blocks back. No table of
all n-grams is ever in one place, and an n-gram that most documents hold costs one entry per block. A block
writes to a part only if it has n-grams there, so that it never sends more rows than it has distinct n-grams.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, functions as F

from agroclimate.llm.common import WHITESPACE
from agroclimate.llm.jaccard import mix


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers with their bytes sorted by place, which compress well if the numbers are small or sorted."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


class Block:
    """The distinct ``grams`` of some texts, and for every text which of them it holds how often.

    ``words`` and ``pairs`` lead from each word, and from each word but a text's first, to the entry of that text for
    the word and for the pair that ends there. ``second`` are the places in ``words`` where these pairs end.
    """

    def __init__(self, texts: list[str]):
        split = [text.encode().lower().split() for text in texts]
        self.n_words = np.array([len(words) for words in split], np.int64)
        # hashing a word takes less time than looking up its hash among so many
        words = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(split)), np.uint64, self.n_words.sum())
        owner = np.repeat(np.arange(len(texts)), self.n_words)
        inside = owner[1:] == owner[:-1]
        pairs = mix(mix(words[:-1]) + words[1:])[inside]
        self.grams, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        held = np.concatenate([owner, owner[1:][inside]]) * len(self.grams) + place
        held, entry, self.times = np.unique(held, return_inverse=True, return_counts=True)
        self.text, self.gram = np.divmod(held, max(1, len(self.grams)))
        self.words, self.pairs = np.split(entry, [len(words)])
        self.second = np.flatnonzero(inside) + 1

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often the texts hold each n-gram; ``chosen`` says which texts count."""
        return np.bincount(self.gram, self.times * chosen[self.text], len(self.grams)).astype(np.int64)


def read_block(rows: pa.Table) -> tuple[pa.Table, np.ndarray, Block]:
    """The documents among ``rows`` in a fixed order, which of them are targets, and their n-grams."""
    docs = rows.filter(pc.invert(rows["is_target_id"]))
    ids = rows.filter(rows["is_target_id"])["doc"].combine_chunks()
    chosen = pc.is_in(docs["doc"], value_set=ids).to_numpy().astype(bool)
    return docs, chosen, Block(docs["text"].to_pylist())


def gram_counts(blocks: DataFrame, n_parts: int) -> DataFrame:
    """For every ``block`` and ``part`` of the hash space, corpus-wide counts of the block's n-grams in order."""
    starts = np.array([(k << 64) // n_parts for k in range(n_parts)], np.uint64)

    def send(rows: pa.Table) -> pa.Table:
        _, chosen, own = read_block(rows)
        background, target = own.counts(np.ones(len(chosen), bool)), own.counts(chosen)
        at = np.append(np.searchsorted(own.grams, starts), len(own.grams))
        parts = np.flatnonzero(np.diff(at))
        cut = lambda values: pa.array([pack(values[at[k] : at[k + 1]]) for k in parts], pa.binary())
        block = pa.array(np.full(len(parts), rows["block"][0].as_py()), pa.int64())
        columns = [block, pa.array(parts, pa.int64()), cut(own.grams), cut(background), cut(target)]
        return pa.Table.from_arrays(columns, ["block", "part", "grams", "background", "target"])

    def add_up(rows: pa.Table) -> pa.Table:
        grams = [unpack(data, np.uint64) for data in rows["grams"].to_pylist()]
        _, place = np.unique(np.concatenate(grams), return_inverse=True)
        ends = np.cumsum([len(own) for own in grams])[:-1]
        totals = []
        for name in ("background", "target"):
            counts = np.concatenate([unpack(data) for data in rows[name].to_pylist()])
            total = np.bincount(place, counts).astype(np.int64)[place]
            totals.append(pa.array([pack(own) for own in np.split(total, ends)], pa.binary()))
        return pa.Table.from_arrays([rows["block"], rows["part"], *totals], ["block", "part", "background", "target"])

    counts = "block long, part long, background binary, target binary"
    sent = blocks.groupBy("block").applyInArrow(send, "block long, part long, grams binary, background binary, target binary")
    return sent.groupBy("part").applyInArrow(add_up, counts)


def mean_losses(
    own: Block, learned: np.ndarray, counts: np.ndarray, everywhere: np.ndarray, n: int, n_everywhere: int, weight: float
) -> np.ndarray:
    """Per text, the mean loss per word (in nats) of a model that learned ``counts`` from ``n`` words.

    A word's loss is the mean of two: without context, and given the word before it; a text's first word has
    the former only. Every n-gram found ``everywhere`` counts ``weight`` times more, in proportion to the
    model's size, so that models of different size are equally sure of what they have rarely seen. A text is
    scored as if the model had not ``learned`` from it.
    """
    extra = weight * n / n_everywhere
    others = counts[own.gram] - own.times * learned[own.text] + extra
    owner = own.text[own.words]
    # no word has more distinct successors than occurrences, and no corpus more distinct words than words
    losses = np.log((n - own.n_words * learned)[owner] + extra * n_everywhere) - np.log(others[own.words])
    before = own.words[own.second - 1]
    follows = np.log(others[before] - extra + extra * everywhere[own.gram][before]) - np.log(others[own.pairs])
    losses[own.second] = (losses[own.second] + follows) / 2
    return np.bincount(owner, losses, len(own.n_words)) / np.maximum(1, own.n_words)


def score_by_domain(
    docs: DataFrame,
    target_ids: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    weight: float = 1.0,
    block_bytes: int = 8_000_000,
) -> DataFrame:
    """Per document id ``n_tokens`` (words), ``target_loss``, ``background_loss`` and ``score``, the latter less the former.

    The target model learns from the documents named in ``target_ids``, the background model from
    all of them; losses are means per word, see :func:`mean_losses`. A higher score means closer to the target;
    equal texts that are both targets, or both not, score alike. Words are separated by ASCII white space and A-Z
    are lower-cased. Null and empty texts have no tokens, no loss and score 0. Without words in target
    documents, both models are the background model. Repeated rows count and score each. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ids = target_ids.select(F.col(id_col).cast(texts.schema["doc"].dataType).alias("doc")).dropna().distinct()

    n_words = F.regexp_count("text", F.lit(f"[^{WHITESPACE}]+"))
    sizes = texts.select("doc", n_words.alias("n"), F.octet_length("text").alias("bytes"))
    n, n_target, n_bytes = (
        sizes.join(ids.withColumn("chosen", F.lit(1)), "doc", "left")
        .agg(F.sum("n"), F.sum(F.col("n") * F.col("chosen")), F.sum("bytes"))
        .first()
    )
    n_blocks = (n_bytes or 0) // block_bytes + 1

    # the target's ids go to the blocks of their documents, so that no text is moved for them
    rows = texts.withColumn("is_target_id", F.lit(False)).unionByName(
        ids.select("doc", F.lit("").alias("text"), F.lit(True).alias("is_target_id"))
    )
    block = F.pmod(F.xxhash64(F.coalesce(F.col("doc").cast("string"), "text")), F.lit(n_blocks))
    blocks = rows.withColumn("block", block).repartition("block")

    measures = ["n_tokens", "target_loss", "background_loss", "score"]

    def score(rows: pa.Table, counts: pa.Table) -> pa.Table:
        found, chosen, own = read_block(rows)
        losses = [np.zeros(len(chosen))] * 2
        if len(own.grams):
            counts = counts.sort_by("part")
            background, target = (
                np.concatenate([unpack(data) for data in counts[name].to_pylist()]) for name in ("background", "target")
            )
            models = [(np.ones(len(chosen), bool), background, n)]
            models.insert(0, (chosen, target, n_target) if n_target else models[0])
            losses = [mean_losses(own, learned, counts, background, size, n, weight) for learned, counts, size in models]
        columns = [own.n_words, *losses, losses[1] - losses[0]]
        return pa.Table.from_arrays([found["doc"], *map(pa.array, columns)], [id_col, *measures])

    kind = texts.schema["doc"].dataType.simpleString()
    counted = gram_counts(blocks, n_blocks).groupBy("block")
    schema = f"`{id_col}` {kind}, n_tokens long, target_loss double, background_loss double, score double"
    return blocks.groupBy("block").cogroup(counted).applyInArrow(score, schema)
