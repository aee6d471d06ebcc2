"""Formatted conversations and the tree of shared openings against round trips and brute force."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, strategies as st

from agroclimate.llm import chats, trie

SCHEMA = "conv_id long, turn long, role string, text string, conv string, node int"
# made up: pieces of the marks of the format, so that texts come close to them or hold them
MARKS = ["### ", "###", "#", "\\", "</turn>", "<", "/turn>", ":\n", ":", "\n", " ", "user", "é"]
marked = st.lists(st.sampled_from(MARKS), max_size=8).map("".join)


@given(st.lists(st.tuples(marked, marked), max_size=5))
def test_written_turns_are_read_back(turns):
    written = [chats.write_turn(*turn) for turn in turns]
    assert chats.parse_chat("".join(chat for chat, *_ in written)) == turns
    assert [chats.unescape(chat[start:end]) for chat, start, end in written] == [text for _, text in turns]


def test_texts_without_conflict_stay_as_they_are():
    assert chats.write_turn("user", "a \\ b:\n#ok")[0] == "### user:\na \\ b:\n#ok</turn>\n"


def conversation_rows() -> list[tuple]:
    """Made-up turns: shared openings, one very long conversation, nulls, repeated rows and marks of the format."""
    rng = random.Random(3)
    rows = []
    for conv in range(120):
        for turn in range(rng.randrange(1, 12)):
            rows.append((conv, turn, ("user", "assistant")[turn % 2], f"text {rng.randrange(1 + turn // 2)} ### é"))
    rows += [(200, turn, "user", "x" * (turn % 3)) for turn in range(300)]
    rows += [(201, None, None, None), (201, 0, "assistant", None), (202, 0, "", ""), (203, 1, "assistant", "\\</turn>")]
    return rows + rows[:2]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([(*row, "x", 1) for row in conversation_rows()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_conversation(rows) -> dict[int, list[tuple[str, str]]]:
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((-1 if turn is None else turn, role or "", text or ""))
    return {conv: [turn[1:] for turn in sorted(turns)] for conv, turns in found.items()}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formatted_conversations_hold_all_turns(rows, nothing):
    formatted = chats.format_conversations(rows)
    found = {row["conv"]: row for row in chats.read_back(formatted).collect()}
    given = by_conversation(conversation_rows())
    assert found.keys() == given.keys()
    for conv, turns in given.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert tuple(found[conv])[1:5] == (len(turns), sha(said), len(learned), sha(learned))
    assert {row["conv"]: len(row["chat"]) for row in formatted.collect()} == {c: r["formatted_chars"] for c, r in found.items()}
    assert chats.read_back(chats.format_conversations(nothing)).count() == 0


def brute_force_tree(conversations: dict[int, list]) -> set[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        path = tuple(turns)
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    rows = set()
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = own + sum(saved[child] for child in children[node])
        listed = ",".join(map(str, sorted(ends[node])))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], sha(listed)))
    return rows


@pytest.mark.parametrize("block", [1, 3, 4, 50])
def test_tree_matches_brute_force(rows, nothing, block):
    found = trie.conversation_tree(trie.gather_turns(rows), block).collect()
    assert {tuple(row) for row in found} == brute_force_tree(by_conversation(conversation_rows()))
    assert trie.conversation_tree(trie.gather_turns(nothing), block).count() == 0


def test_tree_of_conversations_without_turns(spark):
    empty = spark.createDataFrame([(70000, []), (3, []), (4, [("user", "ab")])], "conv long, turns array<struct<role: string, text: string>>")
    found = {tuple(row) for row in trie.conversation_tree(empty).collect()}
    assert found == brute_force_tree({70000: [], 3: [], 4: [("user", "ab")]})
    assert {tuple(row) for row in trie.conversation_tree(empty.where("conv != 4")).collect()} == brute_force_tree({70000: [], 3: []})
