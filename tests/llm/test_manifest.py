"""The Merkle manifest against a plain tree built in Python."""

import hashlib

from pyspark.sql import functions as F

from marketpulse.llm.manifest import build_manifest, digest, fold, proof_text, prove, row_digest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root over ``nodes`` and each one's path: the neighbours before and after it, level by level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[at:at + 16], owners[at:at + 16]) for at in range(0, len(nodes), 16)]
        for run, owned in runs:
            for place, below in enumerate(owned):
                for leaf in below:
                    paths[leaf].append(("".join(run[:place]), "".join(run[place + 1:])))
        nodes, owners = [sha(*run) for run, _ in runs], [sum(owned, []) for _, owned in runs]
    return nodes[0], paths


def expected(rows):
    """``leaf, subroot, root, path`` by row, for rows ``key, group, text``."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    subroots, held = [], []
    for name in order:
        members = sorted(((row[0] is not None, row[0] or 0, leaf_of(row), row) for row in groups[name]), key=lambda m: m[:3])
        subroot, paths = tree([member[2] for member in members])
        subroots.append(subroot)
        held.append([(member[3], member[2], path) for member, path in zip(members, paths)])
    root, above = tree(subroots)
    return sorted((str(row), leaf, subroot, root, path + up) for members, subroot, up in zip(held, subroots, above)
                  for row, leaf, path in members)


def leaf_of(row):
    return sha(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in (row[0], row[2])))


SCHEMA = "key long, source string, text string, rank int, `a.b` string"


def manifest_of(spark, rows):
    table = spark.createDataFrame([(*row, 7, "x") for row in rows], SCHEMA)
    return build_manifest(table, "key", "source", row_digest(F.col("key"), F.col("text")))


def shown(proofs):
    return sorted((str((row.row.key, row.row.source, row.row.text)), row.leaf, row.subroot, row.root,
                   [(level.before, level.after) for level in row.path]) for row in proofs.collect())


def test_paths_equal_a_plain_tree(spark):
    sizes = {"hot": 273, "ä": 16, "b": 17, "one": 1, None: 3, "": 2, **{f"s{i}": 1 for i in range(14)}}
    rows = [(i * 7 % 1_000, name, f"{name} text {i}") for name, size in sizes.items() for i in range(size)]
    rows += [(None, "b", None), (None, "b", ""), (5, "b", "again"), (5, "b", "again"), (6, "one", "ü" * 3_000_000)]
    manifest = manifest_of(spark, rows)
    assert shown(prove(manifest)) == expected(rows)
    # A few leaves are proved alike, and their proofs fold to the root.
    few = prove(manifest, manifest.leaves.where("row.source = 'hot' AND row.key % 50 = 0 OR row.source IS NULL"))
    assert {row[0]: row for row in expected(rows)}.items() >= {row[0]: row for row in shown(few)}.items()
    folded = few.select("root", fold(F.col("leaf")).alias("same"), fold(digest(F.lit("other"))).alias("other"),
                        "path", proof_text().alias("proof")).collect()
    assert folded and all(row.same == row.root != row.other for row in folded)
    assert all(row.proof == "".join(level.before + level.after for level in row.path) for row in folded)


def test_small_tables(spark):
    assert manifest_of(spark, []).root is None
    assert prove(manifest_of(spark, [])).count() == 0
    (only,) = prove(manifest_of(spark, [(1, None, "x")])).collect()
    assert only.leaf == only.subroot == only.root and only.path == []
