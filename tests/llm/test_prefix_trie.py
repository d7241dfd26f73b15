"""The trie against one built in Python, over made-up chats cut into blocks of different lengths."""

import hashlib
import random
from collections import defaultdict

import pytest

from authlens.llm.prefix_trie import member_digests, prefix_trie

pick = random.Random(7)
# Made-up chats of 0 to 30 turns over few texts, so that many begin alike.
CHATS = {c: [(pick.choice(["user", None]), pick.choice(["hé", "b", None])) for _ in range(pick.choice([1, 2, 3, 9, 30]))] for c in range(60)}
CHATS |= {c: CHATS[3] + [("user", "more")] * (c % 3) for c in range(100, 110)} | {-5: [], 10**12: []}


def expected():
    members = defaultdict(list)
    for conv_id, chat in sorted(CHATS.items()):
        chat = tuple((role or "", text or "") for role, text in chat)
        for depth in range(len(chat) + 1):
            members[chat[:depth]].append((conv_id, depth == len(chat)))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode())
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    for node, own in members.items():
        ends = ",".join(str(c) for c, last in own if last)
        parent = members[node[:-1]][0][0] if node else None
        yield own[0][0], len(node), parent, len(own), children[node], leaves[node], saved[node], ends and hashlib.sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("block, chunk", [(16, 1024), (2, 4), (1, 1)])
def test_trie_equals_one_built_in_python(spark, block, chunk):
    # Turn numbers begin with null and have gaps.
    rows = [(c, i * 700 if i else None, role, text, "kept") for c, chat in CHATS.items() for i, (role, text) in enumerate(chat)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "")], "conv_id long, turn long, role string, text string, node string")
    trie = prefix_trie(turns, spark.createDataFrame([(c,) for c in CHATS], "conv_id long"), block, chunk)
    found = trie.nodes.join(member_digests(trie.ends), "node", "left").collect()
    rows = [(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, r.ids_sha256 or "") for r in found]
    assert sorted(rows, key=str) == sorted(expected(), key=str)


def test_no_conversations(spark):
    trie = prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert trie.nodes.count() == trie.ends.count() == member_digests(trie.ends).count() == 0
