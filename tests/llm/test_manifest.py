"""The Merkle manifest against plain hashing of whole trees."""

import hashlib

import pytest

from kassa.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """Root and each leaf's siblings, by whole levels."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 3 * 3
            proofs[i] += [n for j, n in enumerate(nodes[run : run + 3], run) if j != place]
            at[i] = place // 3
        nodes = [h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


@pytest.mark.parametrize("n", [*range(1, 12), 27, 28, 80, 82])
def test_positions_and_proofs(n):
    leaves = [bytes([i]) * 32 for i in range(n)]
    top = manifest.height(n)
    log = manifest.completed(leaves, top)
    assert [log[manifest.position(0, i, n, top)] for i in range(n)] == leaves
    assert manifest.position(top, 0, n, top) == len(log) - 1
    root, siblings = tree([x.hex() for x in leaves])
    for i, proof in enumerate(manifest.block_proofs(b"".join(log), n, top, b"")):
        assert manifest.fold(leaves[i], proof) == (bytes.fromhex(root), h(*siblings[i]))


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_equals_whole_trees(spark, levels):
    # Made up for the test: sources of many sizes, missing values, a repeated row and clashing column names.
    rows = [(i, f"s{i * i % 7}" if i % 5 else None, "de" if i % 3 else None, i, "é\n" * (i % 4) if i % 6 else None) for i in range(60)]
    rows += [(100, "one", "", None, ""), (None, "s1", None, None, "x"), (7, *rows[7][1:])]
    columns = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame([(*r, "a", "b") for r in rows], columns + ", tree string, digest string").repartition(5)
    received = "CASE WHEN doc_id % 2 = 0 THEN replace(text, '\n', '') ELSE text END AS received"
    found = manifest.check_received(docs.selectExpr("*", received), "received", levels).collect()
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[0] is not None, r[0] or 0)):
        groups.setdefault(row[1], []).append(row)
    trees = {source: tree([leaf(r) for r in held]) for source, held in groups.items()}
    root, above = tree([t[0] for t in trees.values()])
    want = []
    for (source, held), up in zip(groups.items(), above):
        for row, siblings in zip(held, trees[source][1]):
            same = row[0] is None or row[0] % 2 or "\n" not in (row[4] or "")
            want.append((row[0], leaf(row), trees[source][0], root, h(*siblings, *up), bool(same)))
    key = lambda r: (r[0] or -1, r[4])
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found], key=key) == sorted(want, key=key)
    assert all((r.folded_root == root) == r.verified for r in found)
    assert manifest.check_received(docs.where("doc_id < 0")).count() == 0
