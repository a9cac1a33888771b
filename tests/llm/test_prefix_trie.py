"""The conversation trie against one built with plain dictionaries.  All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from kpistar.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def _plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1]) if path else 0
    return sorted((min(ids), len(path), min(members[path[:-1]]) if path else -1, len(ids), children[path], leaves[path], saved[path],
                   ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))) for path, ids in members.items())


def _built(trie):
    ends = defaultdict(list)
    for x in trie.ends.collect():
        ends[x.node].append(x.conv_id)
    digests = {x.node: x.sha256 for x in prefix_trie.digest_ends(trie.ends).collect()}
    assert digests == {k: hashlib.sha256(",".join(map(str, sorted(v))).encode()).hexdigest() for k, v in ends.items()}
    return sorted((x.conv_id, x.depth, -1 if x.parent_conv_id is None else x.parent_conv_id, x.n_convs, x.n_children, x.n_leaves,
                   x.saved_tokens, ",".join(map(str, sorted(ends[x.node])))) for x in trie.nodes.collect())


def test_trie_equals_a_plain_one(spark):
    r = random.Random(4)
    conversations = {}
    for conv_id in range(60):
        known = conversations.get(r.randrange(conv_id)) if conv_id else []
        kept = known[:r.randrange(len(known) + 1)]
        conversations[conv_id] = kept + [(r.choice(["user", "bot", ""]), r.choice(["", "a", "é\U0001f600", "long " * 50]))
                                         for _ in range(r.choice([0, 1, 3, 8, 20]))]
    # Long ones fill several blocks of columns, and one ends exactly with a block.
    conversations[60] = [("user", str(k)) for k in range(16)]
    conversations[61] = conversations[60] + [("bot", "more")] * 15
    rows = [(c, t * 10 if t else None, role or None, text or None, "x") for c, turns in conversations.items()
            for t, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert _built(prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA), ids)) == _plain_trie(conversations)


def test_repeated_turns_and_missing_ids(spark):
    rows = [(1, 1, "user", "hi", "x"), (1, 1, "user", "hi", "x"), (2, None, "user", "hi", "x"), (None, 1, "user", "hi", "x")]
    trie = prefix_trie.build_trie(spark.createDataFrame(rows, SCHEMA))
    assert _built(trie) == _plain_trie({1: [("user", "hi")] * 2, 2: [("user", "hi")]})


def test_no_conversations_give_no_nodes(spark):
    trie = prefix_trie.build_trie(spark.createDataFrame([], SCHEMA))
    assert trie.nodes.collect() == [] and prefix_trie.digest_ends(trie.ends).collect() == []
