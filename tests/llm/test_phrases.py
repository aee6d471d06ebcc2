"""Collocations against a plain count of all phrases."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from agroclimate.llm import phrases
from agroclimate.llm.common import MAP_BITS


def sentence(rng: random.Random) -> str:
    words = [f"w{int(rng.paretovariate(0.8)) % 60}" for _ in range(rng.randrange(12))]
    if rng.random() < 0.3:
        words[3:3] = ["New", "York\tCity", "Hall"][: rng.randrange(1, 4)]
    return rng.choice([" ", "  ", "\t"]).join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up sentences with set phrases, and odd rows."""
    rng = random.Random(8)
    rows = [(rng.choice(["en", "en", "fr", None]), "".join(sentence(rng) + rng.choice(".,;:!?\n\x0b\x0c\r ") for _ in range(20))) for _ in range(150)]
    return rows + [("en", None), ("en", ""), (None, " \t. "), ("de", "only once"), ("en", "é\x1cÉ A " * 4000)] + rows[:2]


def brute_force(texts, least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in texts:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            around = (b for q, b in candidates.items() if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} ")
            if not any(100 * b >= 80 * a for b in around):
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("top, one_in, block", [(2000, 8, 8_000_000), (5, 1000, 500)])
def test_collocations_match_brute_force(spark, texts, top, one_in, block):
    docs = spark.createDataFrame([(*row, "x", 1) for row in texts], "lang string, text string, phrase string, f int").repartition(3)
    found = phrases.collocations(docs, top=top, one_in=one_in, block_bytes=block)
    assert sorted(map(tuple, found.collect())) == brute_force(texts, 30, top)


def test_no_texts_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_counts_do_not_depend_on_the_proposals(spark, texts):
    docs = spark.createDataFrame(texts, "lang string, text string")
    coded = phrases.coded_texts(docs, "lang", "text", 2, 10_000).cache()
    nothing, everything = (np.full((1 << MAP_BITS) // 8, bits, np.uint8) for bits in (0, 255))
    words = coded.select(phrases.F.explode(phrases.F.split("words", " ")).alias("phrase")).distinct()
    columns = ["lang", "phrase", "f"]
    few, all_ = (
        sorted(map(tuple, phrases.frequent_phrases(coded, start, 20, 4).select(columns).collect()))
        for start in (nothing | phrases.phrase_map(words), everything)
    )
    assert few == all_ and len(few) > 100


def test_rare_phrases_are_not_counted_as_text(spark, texts):
    coded = phrases.coded_texts(spark.createDataFrame(texts, "lang string, text string"), "lang", "text", 2, 10_000).cache()
    everything = np.full((1 << MAP_BITS) // 8, 255, np.uint8)
    all_ = {(row.lang, row.phrase): row.f for row in phrases.count_phrases(coded, 4, everything).collect()}
    likely = phrases.frequent_map(coded, 4, everything, 20)
    few = {(row.lang, row.phrase): row.f for row in phrases.count_phrases(coded, 4, everything, None, likely).collect()}
    frequent = {phrase for phrase, f in all_.items() if f >= 20}
    assert frequent <= few.keys() and few.items() <= all_.items()
    assert len(few) < len(frequent) + 20 < len(all_) / 5


def test_phrases_of_few_texts_take_little_disk(spark, texts):
    sent = Path(spark.sparkContext._temp_dir)
    before = {file: file.stat().st_size for file in sent.rglob("*") if file.is_file()}
    assert phrases.collocations(spark.createDataFrame(texts, "lang string, text string")).count()
    assert sum(file.stat().st_size for file in sent.rglob("*") if file.is_file() and file not in before) < 2_000_000
