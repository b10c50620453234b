import random

import pytest
import xxhash

from demandflow.llm.components import connected_components
from demandflow.llm.simhash_dedup import fingerprint, linked_fingerprints, near_duplicate_groups


def groups_of(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def test_fingerprint_bits():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"a b c")]
    expected = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > 3)
    assert fingerprint(b"A b\nc d") == sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes[:2]) > 1)
    assert fingerprint("a b c".encode()) == hashes[0] and fingerprint(b" \n") == 0
    assert fingerprint(b"A  b") == xxhash.xxh64_intdigest(b"a b", 42) and expected >= 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_join_all_fingerprints_within_the_distance(spark, distance):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(4)}
    for _ in range(90):
        value = rng.choice(sorted(values))
        for bit in rng.sample(range(64), rng.randint(1, 4)):
            value ^= 1 << bit
        values.add(value)
    signed = sorted(v - (v >> 63 << 64) for v in values)
    links = linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "f long"), distance)
    apart = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count()
    assert all(apart(r.a, r.b) <= distance for r in links.collect())
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: got.get(v, v) for v in signed} == groups_of(signed, lambda a, b: apart(a, b) <= distance)


def test_long_chains_end_at_the_smallest_node(spark):
    order = random.Random(1).sample(range(200), 200)
    edges = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (7, 7), (order[1], order[0])], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == dict.fromkeys(range(200), 0) | {500: 500, 501: 500}


def test_documents_with_odd_rows(frame, babble):
    long = babble(4000, 900)
    rows = [(8, long), (5, long + " end"), (6, long.upper()), (3, None), (2, ""), (None, long), (7, "short"), (7, "short")]
    got = sorted((str(r.doc_id), r.component_id) for r in near_duplicate_groups(frame(rows)).collect())
    assert got == [("2", 2), ("3", 2), ("5", 5), ("6", 5), ("7", 7), ("7", 7), ("8", 5), ("None", 5)]
    assert near_duplicate_groups(frame([])).count() == 0
