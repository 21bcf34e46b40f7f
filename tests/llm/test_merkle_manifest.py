import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from touchline.llm import merkle_manifest as merkle

FIELDS = ("doc_id", "text")


def digest(text):
    return sha256(text.encode()).hexdigest()


def row_text(values):
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def tree(leaves, fanout):
    """Root and, for each leaf, the joined siblings of every level."""
    proofs = [[] for _ in leaves]
    under = [[i] for i in range(len(leaves))]
    nodes = list(leaves)
    while len(nodes) > 1:
        next_nodes, next_under = [], []
        for i in range(0, len(nodes), fanout):
            run = nodes[i : i + fanout]
            for k, node in enumerate(run):
                for leaf in under[i + k]:
                    proofs[leaf].append("".join(run[:k] + run[k + 1 :]))
            next_nodes.append(digest("".join(run)))
            next_under.append(sum(under[i : i + fanout], []))
        nodes, under = next_nodes, next_under
    return nodes[0], proofs


def expected(rows, fanout):
    branches = {}
    for doc_id, text, lang in rows:
        branches.setdefault(lang, []).append((doc_id is not None, doc_id or 0, digest(row_text((doc_id, text)))))
    langs = sorted(branches, key=lambda x: (x is not None, (x or "").encode()))
    built = {lang: tree([leaf for *_, leaf in sorted(branches[lang])], fanout) for lang in langs}
    root, upper = tree([built[lang][0] for lang in langs], fanout)
    out = []
    for lang, above in zip(langs, upper):
        for (*_, leaf), proof in zip(sorted(branches[lang]), built[lang][1]):
            out.append((leaf, built[lang][0], root, "".join(proof + above)))
    return sorted(out)


def manifest_of(frame, **options):
    leaf = merkle.row_digest(*[F.col(c) for c in FIELDS])
    return merkle.manifest(frame, leaf, F.col("lang"), F.col("doc_id"), {"doc_id": F.col("doc_id")}, **options)


@pytest.mark.parametrize("fanout, block_leaves", [(2, 4), (3, 3), (2, 1 << 14)])
def test_roots_and_proofs_equal_a_plain_tree(spark, fanout, block_leaves):
    rng = random.Random(fanout)
    sizes = {"de": 1, "en": 45, None: 7, "é": 4, "fr": 23, "": 2}
    rows = [(rng.randrange(1000) if i % 5 else None, f"text {i % 30}", lang) for lang, n in sizes.items() for i in range(n)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    got = manifest_of(frame, fanout=fanout, block_leaves=block_leaves)
    folded = merkle.folded_root(F.col("leaf"), F.col("places"), F.col("siblings"))
    wrong = merkle.folded_root(F.sha2("leaf", 256), F.col("places"), F.col("siblings"))
    found = got.select("leaf", "subroot", "root", F.array_join("siblings", "").alias("proof"), folded.alias("f"), wrong.alias("w")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == expected(rows, fanout)
    assert all(r.f == r.root != r.w for r in found)


def test_odd_documents(odd_documents, no_documents):
    rows = manifest_of(odd_documents.withColumn("branch", F.lit(1)).withColumn("leaf", F.lit(2))).collect()
    assert sorted(r.doc_id for r in rows) == list(range(odd_documents.count()))
    assert len({r.root for r in rows}) == 1
    assert manifest_of(no_documents).collect() == []
    single = manifest_of(odd_documents.where("doc_id = 3")).first()
    assert single.leaf == single.subroot == single.root and single.siblings == []


def test_repeated_rows_keep_the_root(odd_documents):
    twice = odd_documents.unionByName(odd_documents)
    roots = {r.root for n in (1, 7) for r in manifest_of(twice.repartition(n)).collect()}
    assert len(roots) == 1 and manifest_of(twice).count() == 2 * odd_documents.count()
