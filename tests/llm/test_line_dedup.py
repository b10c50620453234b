from collections import Counter

import numpy as np
import pytest

from demandflow.llm import line_dedup
from demandflow.llm.line_dedup import drop_common_lines
from demandflow.llm.perfect_hash import PerfectHash


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_perfect_hash_numbers_every_key_once(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n).astype(np.uint64))
    perfect = PerfectHash.load(*PerfectHash.build(keys).dump())
    assert sorted(perfect(keys)) == list(range(len(keys)))


def test_matches_brute_force(frame):
    rows = [(i, f"  Shared LINE\t\nown {i}\n\nrare {i // 4}\nshared line\n{'end' if i % 2 else ''}") for i in range(24)]
    rows += [(30, None), (31, ""), (32, "shared line"), (33, "x" * 50_000), (None, "end\nkept"), (0, rows[0][1])]
    docs = frame(rows).withColumnRenamed("lang", "n_lines")
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    counts = Counter(k for _, t in {*rows} for k in {key(x) for x in (t or "").split("\n")} if k)
    expected = sorted((str(i), len((t or "").split("\n")), "\n".join(x for x in (t or "").split("\n") if counts[key(x)] < 10)) for i, t in rows)
    got = drop_common_lines(docs)
    assert sorted((str(r.doc_id), r.n_lines, r.text) for r in got.collect()) == expected
    assert got.columns == ["doc_id", "source", "n_chars", "text", "n_lines", "n_dropped"]
    assert drop_common_lines(frame([])).count() == 0


def test_a_shard_with_many_lines_is_read_by_more_tasks(frame, monkeypatch):
    docs = frame([(i, f"shared\nown {i}\nshared too\nrare {i // 3}") for i in range(200)])
    expected = sorted(map(str, drop_common_lines(docs).collect()))
    monkeypatch.setattr(line_dedup, "LINES_A_TASK", 20)
    assert sorted(map(str, drop_common_lines(docs).collect())) == expected and "shared" not in "".join(expected)
