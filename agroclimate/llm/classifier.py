"""A quality classifier on learned subword vectors.

Every word and character n-gram of a document owns a hashed vector; the document is the mean of its
vectors, and a softmax layer turns that into a score. Training is stochastic gradient descent in
numpy on a bounded sample; scoring covers every whole text in Spark tasks.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F

from agroclimate.llm.common import WordCodes, map_texts

#: Stands for a word pair that occurred before in the same text.
REPEAT = 0


@dataclass(frozen=True)
class Settings:
    buckets: int = 1 << 17
    size: int = 8
    shortest: int = 2
    longest: int = 4
    epochs: int = 5
    rate: float = 0.5
    seed: int = 11


def subwords(words: list[bytes], settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and of the character n-grams of each word in brackets, and whose they are.

    Ordered by word; a bucket may occur again in a word.
    """
    texts = [f"<{word.decode()}>" for word in words]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    owner, place = np.repeat(np.arange(len(words)), sizes), np.arange(len(letters))
    ends = np.repeat(np.cumsum(sizes), sizes)
    found = [np.fromiter(map(zlib.crc32, words), np.uint64, len(words))]
    owners = [np.arange(len(words))]
    code = letters
    for n in range(2, settings.longest + 1):
        code = code[:-1] * np.uint64(0x100000001B3) + letters[n - 1 :]
        if n >= settings.shortest:
            inside = np.flatnonzero(place[: len(code)] + n <= ends[: len(code)])
            found.append(code[inside])
            owners.append(owner[inside])
    mixed = (np.concatenate(found) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
    whose = np.concatenate(owners)
    order = np.argsort(whose, kind="stable")
    return 1 + (mixed[order] % np.uint64(settings.buckets - 1)).astype(np.int64), whose[order]


def repeats(words: list[bytes]) -> int:
    return max(0, len(words) - 1 - len(set(zip(words, words[1:]))))


def document_features(text: str, codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares, which sum to one (an empty text: none)."""
    words = text.encode().split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    times = Counter(words)
    parts = codes(list(times))
    weight = np.repeat(np.fromiter(times.values(), np.float64, len(times)), [len(p) // 8 for p in parts])
    buckets = np.append(np.frombuffer(b"".join(parts), np.int64), REPEAT)
    found, place = np.unique(buckets, return_inverse=True)
    share = np.bincount(place, np.append(weight, 0.0))
    # repeated pairs weigh as much as all subwords of their words
    share[0] += repeats(words) * weight.sum() / len(words)
    return found, (share / share.sum()).astype(np.float32)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def train(texts: list[str], labels: list[int], settings: Settings = Settings()) -> tuple[np.ndarray, float]:
    """Fit vectors and softmax layer; returns a score weight per bucket and the bias.

    As a document is the mean of its vectors, the two layers multiply out to one number per bucket.
    Both classes weigh alike by half their distance in number. With one class only, every text
    scores towards it.
    """

    def own_buckets(words: list[bytes]) -> Iterator[bytes]:
        buckets, whose = subwords(words, settings)
        ends = np.searchsorted(whose, np.arange(len(words) + 1))
        return (buckets[a:b].tobytes() for a, b in zip(ends, ends[1:]))

    codes = WordCodes(own_buckets)
    documents = [document_features(text, codes) for text in texts]
    rng = np.random.default_rng(settings.seed)
    vectors = rng.uniform(-1, 1, (settings.buckets, settings.size)).astype(np.float32) / settings.size
    output = np.zeros((2, settings.size), np.float32)
    bias = np.zeros(2, np.float32)
    steps, step = settings.epochs * len(documents), 0
    for _ in range(settings.epochs):
        for k in rng.permutation(len(documents)):
            buckets, shares = documents[k]
            rate = settings.rate * (1 - step / steps)
            step += 1
            mean = shares @ vectors[buckets]
            error = softmax(output @ mean + bias)
            error[labels[k]] -= 1
            back = error @ output
            output -= rate * np.outer(error, mean)
            bias -= 0.1 * rate * error
            vectors[buckets] -= (rate * len(buckets) ** 0.5) * np.outer(shares, back)
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def score_documents(
    docs: DataFrame, weights: np.ndarray, bias: float, *, id_col: str, text_col: str, settings: Settings = Settings()
) -> DataFrame:
    """``doc`` and ``score`` (0 to 1) of every document; empty and null texts score by the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float64))

    def start() -> Callable[[str], list[tuple]]:
        weight = shared.value

        def known(words: list[bytes]) -> Iterator[tuple[float, int]]:
            buckets, whose = subwords(words, settings)
            return zip(np.bincount(whose, weight[buckets]).tolist(), np.bincount(whose).tolist())

        codes = WordCodes(known)

        def row(text: str) -> list[tuple]:
            words = text.encode().split()
            if not words:
                return [(1 / (1 + np.exp(-bias)),)]
            total, n = map(sum, zip(*codes(words)))
            again = repeats(words) / len(words)
            logit = (total / n + again * weight[REPEAT]) / (1 + again) + bias
            return [(1 / (1 + np.exp(-np.clip(logit, -500, 500))),)]

        return row

    source = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    return map_texts(source, "score double", start)


def held_out(doc: F.Column, folds: int = 5) -> F.Column:
    """Whether a document is kept from training: every ``folds``-th by the checksum of its id."""
    return F.crc32(doc.cast("string").cast("binary")) % folds == 0


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.3,
    max_labelled: int = 4_000,
    settings: Settings = Settings(),
) -> DataFrame:
    """Per document id, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    Trained on at most ``max_labelled`` documents that are labelled and not held out, chosen by a
    hash of their id; without any, every score is 0.5. Only the text enters a score, so that equal texts
    score alike; repeated rows are scored one by one. Null ids count as held out.
    """
    marked = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col(id_col))).select(id_col, "quality")
    chosen = marked.orderBy(F.xxhash64(id_col), id_col, "quality").limit(max_labelled)
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("sample_text"))
    # the chosen labels are bounded, so they may go to every task
    sample = texts.join(F.broadcast(chosen), id_col).toPandas().sort_values([id_col, "sample_text", "quality"])
    if len(sample):
        weights, bias = train(sample["sample_text"].tolist(), sample["quality"].astype(int).tolist(), settings)
    else:
        weights, bias = np.zeros(settings.buckets), 0.0
    scored = score_documents(docs, weights, bias, id_col=id_col, text_col=text_col, settings=settings)
    return scored.select(
        F.col("doc").alias(id_col),
        F.coalesce(held_out(F.col("doc")), F.lit(True)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
