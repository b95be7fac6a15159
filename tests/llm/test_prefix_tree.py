import hashlib
import random

from tributary.llm import prefix_tree as tree

SCHEMA = "conv_id long, turn long, role string, text string, node int, above string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(rows, silent=()):
    """The tree by listing every prefix of every conversation."""
    talks = {c: [] for c in silent}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, said in talks.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(conv)
    found = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = sorted(c for c in convs if len(talks[c]) == len(path))
        found.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                      sum(len(p) == len(path) + 1 for p in below),
                      sum(not any(q[:-1] == p and q for q in members) for p in below),
                      sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
                      hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(found, key=str)


def talks(rng, count):
    """Conversations made up for the test, many of which begin alike."""
    rows = []
    for conv in range(count):
        length = rng.choice([1, 2, 3, 5, 9])
        rows += [(conv, t, rng.choice("ab") if t > 2 else "a", rng.choice(["hi", "é", ""]), 1, "x")
                 for t in range(length)]
    return rows


def built(df):
    assert df.columns == COLUMNS
    return sorted(map(tuple, df.collect()), key=str)


def test_equals_listing_all_prefixes(spark):
    rows = talks(random.Random(1), 120)
    rows += [(500, None, None, None, 1, "x"), (500, 3, "a", "hi", 1, "x"), (501, None, "", "", 1, "x")]
    rows += [(600, t, "a", "long", 1, "x") for t in range(70)]
    turns, silent = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(3,), (700,), (701,)], "conv_id long")
    found = built(tree.prefix_tree(turns, silent))
    assert found == expected(rows, [3, 700, 701])


def test_small_shards_add_up():
    """Every shard size gives the same members per path."""
    rng = random.Random(2)
    said = [[(bytes([rng.randrange(2)]) * 16, 1) for _ in range(rng.randrange(5))] for _ in range(60)]
    whole = {row[0]: row[5] for row in tree.shard_nodes(list(range(60)), said)}
    parts = {}
    for at in range(0, 60, 7):
        for row in tree.shard_nodes(list(range(at, min(at + 7, 60))), said[at:at + 7]):
            parts[row[0]] = parts.get(row[0], 0) + row[5]
    assert parts == whole


def test_rows_without_a_conversation_and_empty_tables(spark):
    assert built(tree.prefix_tree(spark.createDataFrame([(None, 1, "a", "b", 1, "x")], SCHEMA))) == []
    assert built(tree.prefix_tree(spark.createDataFrame([], SCHEMA))) == []
