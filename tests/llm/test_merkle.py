"""The manifest against hashing whole trees anew."""

from hashlib import sha256

from pyspark.sql import functions as F

from dayloom.llm import merkle

COLUMNS = ("doc_id", "text", "lang")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    texts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
    return digest(*texts)


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def proof(nodes, at):
    out = []
    while len(nodes) > 1:
        run = at // 8 * 8
        out += nodes[run:at] + nodes[at + 1 : run + 8]
        nodes, at = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return out


def expected(rows, found):
    trees = {}
    for row in rows:
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    for t in trees.values():
        t.sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
    subroots = [top([leaf(r) for r in trees[n]]) for n in names]
    out = []
    for i, n in enumerate(names):
        leaves = [leaf(r) for r in trees[n]]
        for j, row in enumerate(trees[n]):
            new = top([*leaves[:j], found(row), *leaves[j + 1 :]])
            sides = digest(*proof(leaves, j), *proof(subroots, i))
            out.append((row[0], leaves[j], subroots[i], top(subroots), sides, top([*subroots[:i], new, *subroots[i + 1 :]])))
    return sorted(out, key=repr)


def check(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n int, digest string")
    now = merkle.row_digest("doc_id", F.lower("text"), "lang")
    got = merkle.manifest(docs, "doc_id", "lang", merkle.row_digest(*COLUMNS), now)
    got = got.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("path")), 256), "folded_root")
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows, lambda r: leaf((r[0], r[1] and r[1].lower(), r[2])))


def test_odd_rows(spark):
    rows = [(i, f"Text {i}" if i % 3 else f"small {i}", "en" if i % 4 else "de") for i in range(150)]
    rows += [(None, None, None), (7, "again", "en"), (7, "again", "en"), (5, "", None), (6, "é" * 5000, "fr"), (8, "Z", "")]
    check(spark, rows)


def test_one_row_and_none(spark):
    check(spark, [(1, "Alone", "en")])
    check(spark, [])


def test_many_trees(spark):
    check(spark, [(i, "Aa", f"lang {i % 11}") for i in range(100)])


def test_trees_above_one_block(spark):
    docs = spark.range(merkle.BLOCK * 8 + 1).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"))
    got = merkle.manifest(docs, "doc_id", "lang", merkle.row_digest("doc_id"))
    leaves = [leaf((i,)) for i in range(merkle.BLOCK * 8 + 1)]
    rows = got.select("doc_id", F.sha2(merkle.siblings(F.col("path")), 256).alias("sides"), "root", "folded_root").where("doc_id in (0, 4097, 32768)").collect()
    assert {r.doc_id: r.sides for r in rows} == {i: digest(*proof(leaves, i)) for i in (0, 4097, 32768)}
    assert {r.root for r in rows} == {r.folded_root for r in rows} == {top(leaves)}
