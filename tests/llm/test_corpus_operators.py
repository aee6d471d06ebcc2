"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included."""

import math
import os
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from agroclimate.llm import (
    classifier, common, components as graphs, jaccard, language, licenses, lines, packing, passages, pieces, rules, topk,
)
from agroclimate.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, doc string, text_key string, n long, `from` long"
COMMON = "Subscribe to our newsletter"


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """Invented words, some of them not ASCII."""
    return " ".join(f"wörd{rng.randrange(vocabulary)}" if rng.random() < 0.1 else f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    base, passage = prose(rng, 150), prose(rng, 120)
    rows = [(i, prose(rng, rng.randrange(1, 200)) + (f"\n {COMMON.upper()}\t\n" if i % 3 else "\nend")) for i in range(40)]
    for i in range(40, 70):  # near copies with zero to five changed words
        words = base.split()
        for _ in range(i % 6):
            words[rng.randrange(150)] = f"new{rng.randrange(1000)}"
        rows.append((i, " ".join(words)))
    rows += [(70 + i, f"{prose(rng, 30)} {passage} {prose(rng, 30)}") for i in range(4)]
    rows += [(80, None), (81, ""), (82, " \n\t\n"), (83, "one"), (84, "a" * 3000), (85, prose(rng, 20_000)), (85, "other text, same id")]
    return rows + [rows[0], rows[0], (None, "no id at all"), (None, base)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, "x", "y", 1, 2) for row in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_common_lines_match_brute_force(docs, nothing, texts):
    keyed = {row: [line.strip(" \t\n\x0b\x0c\r").lower() for line in (row[1] or "").split("\n")] for row in texts}
    n_docs = Counter(key for keys in keyed.values() for key in set(keys) if key)
    expected = Counter()
    for row in texts:
        kept = [line for line, key in zip((row[1] or "").split("\n"), keyed[row]) if n_docs[key] < 10]
        expected[row[0], len(keyed[row]), len(keyed[row]) - len(kept), "\n".join(kept)] += 1
    found = lines.drop_common_lines(docs).select("row.doc_id", "n_lines", "n_dropped", "kept_text")
    assert Counter(map(tuple, found.collect())) == expected
    assert lines.drop_common_lines(nothing).count() == 0


def test_first_occurrence_of_a_line_may_stay(spark):
    rows = spark.createDataFrame([(1, "a\nb\na"), (2, "a\nc")], "doc_id long, text string")
    found = lines.drop_common_lines(rows, min_docs=1, keep_first=True).select("row.doc_id", "kept_text").collect()
    assert dict(found) == {1: "a\nb", 2: "c"}


def test_neighbouring_dropped_lines_are_one_run(spark):
    rows = [(1, "x\na\nb\ny\nc"), (2, "a\nb\nc"), (3, "z")]
    maps = lines.keep_bitmaps(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=2).collect()
    assert {row.doc: [tuple(run) for run in row.dropped] for row in maps} == {1: [(1, 2), (4, 4)], 2: [(0, 2)]}


def test_repeated_passages_match_brute_force(docs, nothing, texts):
    length, found = 200, Counter()
    own = [(text or "").encode() for _, text in texts]
    times = Counter(text[i : i + length] for text in own for i in range(len(text) - length + 1))
    for (doc, _), text in zip(texts, own):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if times[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = bytes(gone).replace(b"\0", b" ").split()
        found[doc, len(text), sum(gone), len(spans), bytes(c for c, out in zip(text, gone) if not out)] += 1
    got = passages.drop_repeated_passages(docs, length=length)
    rows = got.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    assert Counter((*row[:4], bytes(row[4])) for row in rows) == found
    assert passages.drop_repeated_passages(nothing).count() == 0


def test_counting_and_sorting_find_the_same_passages(docs):
    texts = docs.selectExpr("xxhash64(text) AS text_key", "text").where("text IS NOT NULL")
    by_sort = passages.repeated_spans(texts, 200)
    by_count = passages.repeated_spans(texts, 200, most_sorted=0)
    assert sorted(by_sort.collect()) == sorted(by_count.collect())


@pytest.mark.parametrize("most_sorted", [0, 1000])
def test_one_occurrence_of_a_passage_may_stay(spark, most_sorted):
    rng = random.Random(2)
    shared = [prose(rng, 90), prose(rng, 90)]
    own = [f"{prose(rng, 60)} {shared[i % 2]} {prose(rng, 60)} {shared[0] if i == 4 else ''}".encode() for i in range(6)]
    rows = spark.createDataFrame([(i, text.decode()) for i, text in enumerate(own)], "text_key long, text string")
    length, left = 200, {}
    for row in passages.repeated_spans(rows, length, True, most_sorted).collect():
        left[row.text_key] = [(span["from"], span["to"]) for span in row.spans]
    runs, kept = Counter(), Counter()
    for i, text in enumerate(own):
        for at in range(len(text) - length + 1):
            runs[text[at : at + length]] += 1
            kept[text[at : at + length]] += not any(at < end and start < at + length for start, end in left.get(i, []))
    assert max(kept.values()) == 1 and max(runs.values()) == 4
    assert all(passage.encode() in b"".join(text for i, text in enumerate(own) if i < 2) for passage in shared) and left.keys() == {2, 3, 4, 5}


def test_suffix_order_is_that_of_python():
    text = bytes(random.Random(1).choices(b"ab", k=600))
    starts = np.arange(500)
    order = passages.suffix_order(passages.PrefixHashes(text), starts, np.zeros(500, int), 100)
    assert order.tolist() == sorted(range(500), key=lambda i: (text[i : i + 100], i))


def linked_groups(texts, width: int, percent: int) -> tuple[list[set], list[int]]:
    """Shingles and group number of every row, by comparing all pairs."""
    sets = []
    for _, text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    return sets, group


def components(texts, width: int, percent: int) -> list[tuple[int, int | None]]:
    """Set size and smallest linked id of every row."""
    sets, group = linked_groups(texts, width, percent)
    names = {g: min((d for (d, _), h in zip(texts, group) if h == g and d is not None), default=None) for g in set(group)}
    return [(len(own), names[g]) for own, g in zip(sets, group)]


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_components_match_brute_force(docs, texts, width, percent):
    found = jaccard.similar_components(docs, width=width, percent=percent).select("doc", "n_shingles", "component_id")
    expected = Counter((doc, *own) for (doc, _), own in zip(texts, components(texts, width, percent)))
    assert Counter(map(tuple, found.collect())) == expected


def test_one_document_of_each_component_stays(docs, nothing, texts):
    kept = jaccard.one_per_component(docs)
    assert kept.columns == docs.columns
    groups = {}
    for row, group in zip(texts, linked_groups(texts, 3, 90)[1]):
        groups.setdefault(group, []).append(row)
    expected = [min(rows, key=lambda row: (row[0] is None, row[0] or 0)) for rows in groups.values()]
    assert Counter((row.doc_id, row.text) for row in kept.collect()) == Counter(expected)
    assert jaccard.one_per_component(nothing).count() == 0


def test_only_likely_near_copies_have_their_shingles_written(spark, monkeypatch):
    rng = random.Random(8)
    frame = [prose(rng, 60) for _ in range(2)]
    # all share a long opening, so that they meet in the index, but only the last two are near copies
    rows = [(i, f"{frame[0]} {prose(rng, 60, 10**6)}") for i in range(30)] + [(90, " ".join(frame)), (91, " ".join(frame) + " end")]
    written, write = {}, common.shared_table

    def counted(df, name, **options):
        table = write(df, name, **options)
        if name in ("similar-groups", "candidate-shingles"):
            written[name] = max(written.get(name, 0), table.count())
        return table

    monkeypatch.setattr(jaccard, "shared_table", counted)
    found = jaccard.similar_components(spark.createDataFrame(rows, "doc_id long, text string"), width=5, percent=80)
    assert {row.doc: row.component_id for row in found.collect()} == {i: min(i, 90) for i, _ in rows}
    assert written["similar-groups"] > 2 and written["candidate-shingles"] == 2


def test_known_components_take_one_round(spark, monkeypatch):
    written, write = [], common.shared_table
    monkeypatch.setattr(graphs, "shared_table", lambda df, name: written.append(name) or write(df, name))
    found = graphs.smallest_members(spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long"))
    assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(1, 21)]
    written.clear()
    again = graphs.smallest_members(found.toDF("a", "b"))
    assert sorted(again.collect()) == sorted(found.collect()) and len(written) == 2


def test_index_meets_every_pair_above_the_threshold():
    rng = np.random.default_rng(3)
    for size in (1, 5, 9, 19, 40, 150, 900):
        for _ in range(20):
            own = rng.integers(0, 2**64, size, np.uint64)
            gone = int(rng.integers(0, size // 10 + 1))
            a, b = np.unique(own), np.unique(own[gone:])
            if gone and 10 * len(b) >= 9 * len(a):
                assert np.intersect1d(jaccard.index_entries(a, 90), jaccard.index_entries(b, 90)).size


def test_long_texts_without_a_relation_rarely_meet_in_the_index():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 2**64, 4300, np.uint64)) for _ in range(40)]
    entries = np.concatenate([jaccard.index_entries(own, 80) for own in sets])
    assert len(entries) - len(np.unique(entries)) == 0


def test_brief_sketches_tell_long_texts_apart(spark):
    rng = random.Random(5)
    docs = spark.createDataFrame([(i, prose(rng, 5000, 10**6)) for i in range(2)], "doc long, text string")
    a, b = jaccard.set_table(docs, 5, 80).collect()
    differing = np.bitwise_count(np.bitwise_xor(*jaccard.of_one_length([a.brief, b.brief]))).sum()
    assert differing > 20 * (a.n_shingles + b.n_shingles) // 180


def test_rows_without_a_match_go_before_a_join(spark):
    rows = spark.range(1000).select("id", common.F.xxhash64("id").alias("key"))
    wanted = rows.where("id % 100 = 0")
    found = {row.id for row in common.possible_rows(rows, "key", wanted).collect()}
    assert {*range(0, 1000, 100)} <= found and len(found) < 20


def test_a_process_keeps_only_what_its_latest_task_asked_for():
    first = common.begun(lambda: common.kept_between_tasks(Counter, "ab"))
    assert common.begun(lambda: common.kept_between_tasks(Counter, "ab")) is first
    common.begun(lambda: None)
    assert common.begun(lambda: common.kept_between_tasks(Counter, "ab")) is not first


def test_packing_places_every_piece_once(docs, nothing, texts):
    tokenizer = (Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text()
    rows = packing.pack_documents(docs, tokenizer, capacity=512).collect()
    filled = {}
    for row in rows:
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert sum(row.piece == 0 for row in rows) == len(texts)
    assert len(filled) <= 1.05 * sum(row.length for row in rows) / 512 + 1
    assert packing.pack_documents(nothing, tokenizer).count() == 0


def test_split_words_have_the_ids_of_the_tokenizer():
    text = tokenizer_file("word_bpe_49k.json").read_text()
    words = "It's 'super don'T x² 10²3 ½ ǅ İstanbul Straße ΑΣ é ́a ŉ ª1 “q”—no _a_ a\xadb a b   \x7f 한국 <|endoftext|>".split(" ")
    expected = Tokenizer.from_str(text).encode_batch(words, add_special_tokens=False)
    found = packing.WordTokenizer(text)([word.encode() for word in words])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [word.ids for word in expected]


def test_latin_characters_have_the_ids_of_the_tokenizer():
    text = tokenizer_file("word_bpe_49k.json").read_text()
    latin = [char for char in map(chr, range(0x2060)) if packing.LATIN.fullmatch(char)]
    words = [word for char in latin for word in (char, f"a{char}B", f"1{char}'s")]
    expected = Tokenizer.from_str(text).encode_batch(words, add_special_tokens=False)
    found = packing.WordTokenizer(text)([word.encode() for word in words])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [word.ids for word in expected]


def test_frequent_words_stay_known_when_many_rare_ones_come():
    encoded = Counter()

    def encode(words: list[str]) -> list[int]:
        encoded.update(words)
        return [len(word) for word in words]

    codes = common.WordCodes(encode, limit=100)
    for k in range(500):
        assert codes(["the", "a", "the", f"rare{k}"]) == [3, 1, 3, len(f"rare{k}")]
    assert encoded["the"] == encoded["a"] == 1 and len(codes.known) <= 100


def test_tokenizers_are_kept_for_later_tasks():
    text, model = tokenizer_file("word_bpe_49k.json").read_text(), tokenizer_file("piece_bpe_32k.model").read_bytes()
    assert packing.word_codes(text) is packing.word_codes(text) and pieces.codec(model) is pieces.codec(model)


def test_words_have_the_same_pieces_together_and_alone(texts):
    codec = pieces.Codec(tokenizer_file("piece_bpe_32k.model").read_bytes())
    words = sorted({f" {word}" for _, text in texts for word in (text or "").split(" ")} - {" "})[:900]
    together = codec._encode_joined(words)
    assert together == list(codec._encode_singly(words)) and len(together) == len(words)
    assert codec._encode_joined([" a", "  b"]) is None and codec._encode_joined([" a\u2581b"]) is None


def test_pieces_decode_to_the_text(docs, nothing, texts):
    model = (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()
    rows = pieces.encode_documents(docs, model).collect()
    assert len(rows) == len(texts) and all(row.round_trip for row in rows)
    assert pieces.encode_documents(nothing, model).count() == 0


def test_pieces_are_those_of_sentencepiece_with_a_space_at_the_end():
    codec = pieces.Codec(tokenizer_file("piece_bpe_32k.model").read_bytes())
    for text in ("one trailing space ", "two  ", " ", "wörd 한국\n "):
        ids, parity, round_trip = codec.encode(text)
        assert (ids.tolist(), parity, round_trip, codec.decode(ids)) == (codec.original.encode(text), True, True, text)


def test_texts_decode_as_their_words_do(texts):
    codec = pieces.Codec(tokenizer_file("piece_bpe_32k.model").read_bytes())
    for text in [text or "" for _, text in texts] + ["a \u2581b", "\u2581", "  \n \U0001f600x\x00 ", "\ufb01n ½"]:
        ids, _, round_trip = codec.encode(text)
        assert round_trip == (codec.decode(ids) == text)


def test_top_inner_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8)).round(2)
    vectors[7] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = topk.top_inner_products(table, is_query=table["vec_id"] % 50 == 0)
    whole = np.floor(256 * vectors).astype(int)
    expected = set()
    for query in range(0, 300, 50):
        scores = sorted((-int(whole[query] @ whole[i]), i) for i in range(300) if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)}
    assert set(map(tuple, found.collect())) == expected
    assert topk.top_inner_products(table.limit(0), is_query=table["vec_id"] % 50 == 0).count() == 0


@pytest.fixture(scope="module")
def marked(spark):
    """Good texts are prose; bad ones, made up for the test, are full of symbols."""
    rng = random.Random(9)
    rows = [(i, prose(rng, 80) if i % 2 else " ".join(rng.choice(["$$$", "win", "#1", "w3"]) + str(i) for _ in range(80)), i % 2) for i in range(300)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_rules_tell_bad_texts_apart(marked, docs, nothing):
    labels = marked.where("doc_id < 200").select("doc_id", "quality")
    judged = rules.judge_documents(marked.drop("quality"), labels).where("doc_id >= 200")
    right = judged.join(marked.select("doc_id", "quality"), "doc_id").where("kept = (quality = 1)").count()
    assert right >= 95
    odd = {row.doc_id: row for row in rules.judge_documents(docs, labels.limit(0)).collect()}
    assert odd[80].n_words == 0 and odd[80].base_failed and not odd[80].kept
    assert rules.judge_documents(nothing, labels).count() == 0


def test_text_statistics():
    text = "a b c a b c x\n\nA# line\nA# line\n"
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, *_ = rules.describe(text)
    assert (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) == (11, 19, 2, 1, 6)


def test_classifier_generalises(marked, docs, nothing):
    labels = marked.select("doc_id", "quality")
    found = classifier.classify_documents(marked.drop("quality"), labels).where("held_out")
    rows = found.join(labels, "doc_id").collect()
    assert rows and np.mean([row.predicted == row.quality for row in rows]) > 0.95
    odd = classifier.classify_documents(docs, labels.limit(0)).collect()
    assert len(odd) == docs.count() and all(0 <= row.score <= 1 for row in odd)
    assert classifier.classify_documents(nothing, labels).count() == 0


def test_domain_scores_favour_the_target(marked, docs, nothing):
    good = marked.where("quality = 1 AND doc_id < 200").select("doc_id")
    scores = language.score_by_domain(marked, good).where("doc_id >= 200").collect()
    near, far = ([row.score for row in scores if row.doc_id % 2 == part] for part in (1, 0))
    assert min(near) > max(far)
    assert {row.score for row in language.score_by_domain(docs, good.limit(0)).collect()} == {0.0}
    assert language.score_by_domain(nothing, good).count() == 0


def test_domain_scores_tell_phrases_apart(spark):
    """Both kinds of text have the same words, but in different order."""
    rng = random.Random(3)
    phrases = ["red fox", "old tree", "cold rain", "long road"], ["fox red", "tree old", "rain cold", "road long"]
    rows = [(i, " . ".join(rng.choices(phrases[i % 2], k=40))) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    good = table.where("doc_id < 100 AND doc_id % 2 = 0").select("doc_id")
    whole = {row.doc_id: row.score for row in language.score_by_domain(table, good).collect()}
    assert min(whole[i] for i in range(100, 200, 2)) > max(whole[i] for i in range(101, 200, 2))
    split = {row.doc_id: row.score for row in language.score_by_domain(table, good, block_bytes=5000).collect()}
    assert split == pytest.approx(whole)


def test_language_losses_equal_plain_counting(spark, texts):
    """Every loss again, from counts over all texts but the scored one."""
    rows = [(i, text) for i, (_, text) in enumerate(texts) if not text or len(text) < 5000] + [(1000, None), (1001, "Solo")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("not read"))
    found = language.score_by_domain(table, table.where("doc_id % 3 = 0"), block_bytes=20_000).collect()
    words = {i: (text or "").encode().lower().split() for i, text in rows}
    assert len(found) == len(rows)

    def loss(doc: int, learned: set[int]) -> float:
        n_all, n = sum(map(len, words.values())), sum(len(words[i]) for i in learned)
        extra, own = n / n_all, words[doc] if doc in learned else []
        everywhere, counts = singles_and_pairs(words.values()), singles_and_pairs(words[i] for i in learned - {doc})
        total = 0.0
        for at, word in enumerate(words[doc]):
            alone = -math.log((counts[word] + extra) / (n - len(own) + extra * n_all))
            before = words[doc][at - 1] if at else None
            if at:
                given = (counts[before, word] + extra) / (counts[before] + extra * everywhere[before])
                alone = (alone - math.log(given)) / 2
            total += alone
        return total / max(1, len(words[doc]))

    targets = {i for i in words if i % 3 == 0}
    for row in found:
        if row.doc_id % 4 == 0 or row.doc_id > 80:
            target, background = loss(row.doc_id, targets), loss(row.doc_id, set(words))
            assert (row.target_loss, row.background_loss) == pytest.approx((target, background))
            assert row.score == pytest.approx(background - target)
            assert row.n_tokens == len(words[row.doc_id])


def singles_and_pairs(texts) -> Counter:
    counts = Counter()
    for words in texts:
        counts.update(words)
        counts.update(zip(words, words[1:]))
    return counts


def test_license_notices_are_found_where_they_stand(spark, docs, nothing):
    name, notice = licenses.NOTICES[0]
    text = "Some words before. " + notice + " And some after."
    row = licenses.find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.license, row.coverage) == (name, 1.0)
    assert text[row.start : row.end].rstrip(".") == notice.strip().rstrip(".")
    assert licenses.find_licenses(docs).count() == licenses.find_licenses(nothing).count() == 0


def test_pipeline_keeps_one_of_many_copies(spark, tmp_path):
    rng = random.Random(4)
    copied = "\n".join(prose(rng, 30) for _ in range(4))
    rows = [(i, copied) for i in range(12)] + [(i, prose(rng, 120)) for i in range(12, 20)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).where("length > 1").select("doc_id").distinct().collect()
    assert sorted(row.doc_id for row in packed) == [0, *range(12, 20)]


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    """A folder without labels, and odd documents: repeated rows, no text, no words, no id, very long, clashing columns."""
    rng = random.Random(8)
    first, second, long = prose(rng, 120), prose(rng, 120), prose(rng, 60_000, 5000)
    rows = [(1, first), (1, first), (2, None), (3, ""), (4, long), (5, first), (6, " \n\t"), (None, second)]
    folder = str(tmp_path_factory.mktemp("odd"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame([(*row, "x", 7, None) for row in rows], "doc_id long, text string, doc string, n long, `row` int")
    return folder, docs


@pytest.mark.parametrize(
    "stage, kept",
    [
        ("quality_rules", [1, 1, 4, 5, None]),
        ("line_dedup", [1, 1, 2, 3, 4, 5, 6, None]),
        ("near_copies", [1, 4, None]),
        ("repeated_passages", [1, 1, 2, 3, 4, 5, 6, None]),
    ],
)
def test_pipeline_stages_take_odd_documents(spark, odd_docs, stage, kept):
    folder, docs = odd_docs
    run = dict(corpus_pipeline.STAGES)[stage]
    found = run(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert sorted((row.doc_id for row in rows), key=lambda i: (i is None, i)) == kept
    assert {(row.doc, row.n, row["row"]) for row in rows} == {("x", 7, None)}
    long = docs.where("doc_id = 4").first().text
    assert [row.text for row in rows if row.doc_id == 4] == [long]
    assert run(spark, docs.limit(0), folder).count() == 0


def test_packing_stage_takes_odd_documents(spark, odd_docs):
    folder, docs = odd_docs
    pack = dict(corpus_pipeline.STAGES)["packing"]
    pieces = pack(spark, docs, folder).collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(row.doc_id for row in docs.collect())
    assert all(row.length == 1 for row in pieces if row.doc_id in (2, 3))
    assert pack(spark, docs.limit(0), folder).count() == 0


@pytest.mark.parametrize(
    "text, name",
    [
        ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
        ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
        ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ],
)
def test_similar_licenses_are_told_apart(text, name):
    (match, start, end), = licenses.Scanner(licenses.NOTICES, 0.8).scan(text)
    assert (licenses.NOTICES[match.template][0], match.coverage) == (name, 1.0)


def test_extra_words_lower_the_coverage():
    (match, *_), = licenses.Scanner([("CC-BY-4.0", "Licensed under CC BY 4.0.")], 0.8).scan("Licensed under CC BY-XY 4.0.")
    assert match.coverage == 6 / 7


def test_shared_tables_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = (files.apply(k).getName() for k in range(files.size()))
        return {name for name in names if name.startswith("shuffle_")}

    counts = spark.range(100_000).groupBy(F.xxhash64("id").alias("h")).count()
    before, setting = shuffled(), spark.conf.get(common.CLEAN_SHUFFLES, None)
    table = common.shared_table(counts, "counts")
    deadline = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not left and spark.conf.get(common.CLEAN_SHUFFLES, None) == setting
    assert table.count() == 100_000
