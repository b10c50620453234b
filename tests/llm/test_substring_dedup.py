import re

import pytest

from demandflow.llm import substring_dedup
from demandflow.llm.substring_dedup import remove_repeated_passages


def brute_force(rows, window):
    texts = {i: re.findall(r"[^ \t-\r]+", t or "") for i, t in rows if i is not None}
    seen, out = set(), {}
    for i in sorted(texts):
        words, gone = texts[i], set()
        for s in range(len(words) - window + 1):
            key = tuple(words[s : s + window])
            if key in seen:
                gone |= set(range(s, s + window))
            seen.add(key)
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


@pytest.mark.parametrize("packet", [50, 1_000_000])
def test_matches_brute_force(frame, babble, monkeypatch, packet):
    monkeypatch.setattr(substring_dedup, "WORDS_A_PACKET", packet)
    shared = babble(9)
    rows = [(i, f"{babble(i % 23, 3)} {shared if i % 2 else ''}\n{babble(30, 4)} é") for i in range(60)]
    rows += [(60, None), (61, ""), (62, " \t\n"), (63, "a " * 3000), (64, rows[5][1]), (-3, rows[9][1])]
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(frame(rows), window=6).collect()}
    assert got == brute_force(rows, 6)


def test_copied_rows_and_missing_ids(frame):
    text = " ".join(map(str, range(30)))
    rows = remove_repeated_passages(frame([(4, text), (4, text), (None, text), (9, text)])).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in rows) == [("4", 0), ("4", 0), ("9", 30), ("None", 0)]
    assert remove_repeated_passages(frame([])).count() == 0
