import random

import xxhash
from pyspark.sql import functions as F

from authlens.llm.simhash import fingerprint_links, near_duplicates, simhash, without_near_duplicates
from authlens.operators.components import connected_components

from .conftest import prose


def plain_simhash(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").replace("\x0c", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = [None, "", " ", "One", "a b c", "A b\tC d", prose(1, 5), prose(2, 300), "É\x1cÀ x\x0by z \xa0 w"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", simhash(F.col("text")).alias("fp")).collect()
    assert [row.fp % (1 << 64) for row in rows] == [plain_simhash(row.text) for row in rows]


def test_links_connect_what_brute_force_connects(spark):
    pick, values = random.Random(8), set()
    for _ in range(150):
        base = pick.getrandbits(64)
        for _ in range(pick.choice([1, 1, 2, 5])):
            values.add(base)
            for _ in range(pick.randrange(1, 7)):
                base ^= 1 << pick.randrange(64)
    centre = pick.getrandbits(64)  # a large group in which nearly all are near each other
    values |= {centre ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    group = {v: v for v in signed}

    def top(v):
        while group[v] != v:
            v = group[v]
        return v

    for i, a in enumerate(signed):
        for b in signed[:i]:
            if ((a ^ b) % (1 << 64)).bit_count() <= 4:
                x, y = sorted((top(a), top(b)))
                group[y] = x
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")
    found = connected_components(fps.withColumnRenamed("fp", "node"), fingerprint_links(fps)).collect()
    assert {row.node: row.component for row in found} == {v: top(v) for v in signed}


def test_odd_documents(odd_documents):
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    wordless = {row.component_id for row in rows if row.doc_id in (2, 3, 4)}
    assert wordless == {2}
    assert {row.component_id for row in rows if row.doc_id == 8} == {1}
    kept = without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    groups = len({row.component_id for row in rows}) + (1 if len({r.fp for r in rows if r.doc_id == 1}) > 1 else 0)
    assert kept.count() == groups
    assert near_duplicates(odd_documents.limit(0)).count() == 0
