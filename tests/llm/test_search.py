import random
from collections import Counter
from math import log1p

import numpy as np

from demandflow.llm.decontaminate import find_leaks
from demandflow.llm.vector_search import quantised, top_products


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: [float(np.float32(x)) for x in rng.normal(size=8).round(1)] for i in range(600)}
    rows = [*vectors.items(), (700, None), (701, [1.0, None]), (702, [float("nan")] * 8), (703, [float("inf")] * 8)]
    table = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3))
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = {(q, k, i, -s) for q in range(0, 600, 50) for k, (s, i) in enumerate(sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10], 1)}
    assert {tuple(r) for r in top_products(table.where("id % 50 = 0"), table, queries_a_block=5).collect()} == expected
    few = table.where("id < 3")
    assert top_products(few, few).count() == 6 and top_products(few.limit(0), few).count() == 0


def test_repeated_vectors_do_not_push_out_others(spark):
    rows = [(i, [float(i)]) for i in range(30)] + [(29, [29.0])] * 15 + [(28, [28.0])] * 3
    table = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(2))
    found = top_products(table.where("id = 1"), table).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(29, 19, -1))


def test_benchmark_passages_are_found(spark, frame, babble):
    items = [babble(n, 5000) for n in (12, 30, 31, 60)]
    words = items[1].split()
    rows = [(i, f"{babble(50, 5000)}\n{item.upper()}  {babble(9, 5000)}") for i, item in enumerate(items)]
    rows += [(10, " ".join(words[1:])), (11, " ".join(words[:15])), (12, None), (13, ""), (14, items[0]), (14, items[0]), (15, babble(3000, 5000)), (None, items[2])]
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id long, text string")
    found = sorted((str(r.doc_id), r.item_id, r.begin) for r in find_leaks(frame(rows), bench).collect())
    assert found == sorted([*((str(i), i, 50) for i in range(4)), ("10", 1, 0), ("14", 0, 0), ("14", 0, 0), ("None", 2, 0)])
    assert find_leaks(frame([]), bench).count() == 0 and find_leaks(frame(rows), bench.limit(0)).count() == 0


def test_swapped_and_edited_passages_equal_brute_force(spark, frame, babble):
    """Every window of every text against every item; fingerprints may miss one in ten of the alike pairs, and add none."""
    rng = random.Random(4)
    items = {i: babble(rng.randint(15, 60), 5000).split() for i in range(40)}
    texts = {}
    for i in range(240):
        words = list(items[i % 40])
        if i % 3 == 0:
            half = len(words) // 2
            words = words[half:] + words[:half]
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "other"
        texts[i] = [*babble(20, 5000).split(), *words, *babble(20, 5000).split()]
    shingles = lambda words: Counter(zip(*[words[k:] for k in range(5)], strict=False))
    held = Counter(s for words in items.values() for s in shingles(words))
    weigh = lambda bag: sum(n * log1p(len(items) / max(held[s], 1)) for s, n in bag.items())

    def similarity(words, i):
        a, b = shingles(words), shingles(items[i])
        return weigh(a & b) / weigh(a | b)

    alike = {}
    for t, words in texts.items():
        size = len(items[t % 40])
        best = max(similarity(words[k : k + size], t % 40) for k in range(len(words) - 4))  # the last ones end with the text
        if best >= 0.8 - 1e-9:
            alike[t, t % 40] = best
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(frame([(i, " ".join(w)) for i, w in texts.items()]), bench).collect()}
    assert found.keys() <= alike.keys() and len(found) >= 0.9 * len(alike) > 60
    assert any(t % 3 == 0 for t, _ in found) and np.mean([abs(found[k] - alike[k]) < 1e-9 for k in found]) > 0.9
