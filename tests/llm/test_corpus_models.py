"""The manifest, the token alignment and the byte model against plain versions on made-up texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256
from math import exp, lgamma, log, log10, pi

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandflow.llm import context_model, merkle_manifest, queries, token_alignment

H = lambda text: sha256(text.encode()).hexdigest()


@pytest.fixture
def folder(spark, tmp_path):
    """Write a documents table and return its folder."""
    def make(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, leaf string"
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)
    return make


def doc(i, text, source="a", lang="en"):
    return i, text, lang, source, None if text is None else len(text), "a clashing column"


# Manifest ------------------------------------------------------------------------------------------------------------


def plain_tree(leaves):
    """Root and, for each leaf, the runs on its way: (place in the run, the whole run)."""
    ways, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for k, way in enumerate(ways):
            first = at[k] // 16 * 16
            way.append((at[k] - first, level[first : first + 16]))
            at[k] //= 16
        level = [H("".join(level[k : k + 16])) for k in range(0, len(level), 16)]
    return level[0], ways


def plain_manifest(rows):
    import zlib
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: H("".join(map(part, (r[0], r[3], r[2], r[4], text))))
    trees = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        trees[r[3]].append(r)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    inner = {s: plain_tree([leaf(r, r[1]) for r in trees[s]]) for s in names}
    root, upper = plain_tree([inner[s][0] for s in names])
    out = {}
    for s, way_up in zip(names, upper, strict=True):
        for r, way in zip(trees[s], inner[s][1], strict=True):
            tampered = zlib.crc32(str(r[0]).encode()) % 5 == 0 and r[1] is not None
            node = leaf(r, "".join(c.lower() if "A" <= c <= "Z" else c for c in r[1]) if tampered else r[1])
            beside = ""
            for place, run in way + way_up:
                beside += "".join(run[:place] + run[place + 1 :])
                node = H("".join([*run[:place], node, *run[place + 1 :]]))
            out[r[0]] = (leaf(r, r[1]), inner[s][0], root, H(beside), node, node == root)
    return out


@pytest.mark.parametrize("sizes", [{"one": 1}, {"a": 1, None: 17, "ż": 16, "": 300}, {f"s{k}": 2 for k in range(20)}])
def test_manifest_equals_a_plain_tree(spark, folder, sizes):
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append(doc(i * 3, None if i % 7 == 5 else f"Text {i} Ä" if i % 4 else "no capitals", source, None if i % 3 else "en"))
            i += 1
    got = {r.doc_id: tuple(r)[1:] for r in queries.dataset_manifest(spark, folder(rows)).collect()}
    assert got == plain_manifest(rows)


def test_manifest_of_odd_rows(spark, frame):
    rows = [(None, "x"), (None, None), (4, "Same"), (4, "Same"), (5, "")]
    out = merkle_manifest.manifest(frame(rows), ["doc_id", "text"]).collect()
    assert len(out) == 5 and len({r.root for r in out}) == 1
    assert all((r["copies"][-1] if r["copies"] else r.leaf) == r.root for r in out)
    assert merkle_manifest.manifest(frame(rows).limit(0), ["doc_id", "text"]).count() == 0


# Alignment -----------------------------------------------------------------------------------------------------------


def test_pieces_of_a_merge_give_the_same_overlaps():
    rng = np.random.default_rng(3)
    for _ in range(200):
        n = int(rng.integers(1, 40))
        a, b = (np.append(np.flatnonzero(rng.random(n - 1) < p) + 1, n) for p in rng.random(2))
        spans = lambda ends: list(zip([0, *ends[:-1]], ends, strict=True))
        links = {(i, j) for i, x in enumerate(spans(a)) for j, y in enumerate(spans(b)) if x[0] < y[1] and y[0] < x[1]}
        for piece in (1, 2, 3, 7, 1000):
            i, j, last_a, last_b = token_alignment.overlaps(a, b, piece)
            assert len(i) == len(links) and set(zip(i.tolist(), j.tolist(), strict=True)) == links
            assert a[last_a].tolist() == b[last_b].tolist() == sorted({*a.tolist()} & {*b.tolist()})


def plain_alignment(rows):
    """The documented results from the two libraries, token by token."""
    files = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{files}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{files}/piece_bpe_32k.model")
    byte_of, linked, found = token_alignment.byte_characters(), Counter(), {}

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    for i, text, *_ in rows:
        whole = f" {text}".encode()
        a = a_model.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_parts, b_parts = [bytes(byte_of[c] for c in a_model.id_to_token(t)) for t in a], [b_bytes(t) for t in b]
        if b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            a, b, a_parts, b_parts = [], [], [], []
        a_ends, b_ends = np.cumsum([0, *map(len, a_parts)]), np.cumsum([0, *map(len, b_parts)])
        links = [(a[x], b[y]) for x in range(len(a)) for y in range(len(b)) if a_ends[x] < b_ends[y + 1] and b_ends[y] < a_ends[x + 1]]
        linked.update(links)
        cuts = sorted(set(a_ends.tolist()) & set(b_ends.tolist()))
        between = lambda ids, ends, p, q: ",".join(str(t) for t, e in zip(ids, ends[1:], strict=True) if p < e <= q)
        groups = ";".join(f"{between(a, a_ends, p, q)}|{between(b, b_ends, p, q)}" for p, q in zip(cuts, cuts[1:], strict=False))
        found[i] = len(a), len(b), len(cuts) - 1, links, groups
    most = Counter()
    for (_, y), n in linked.items():
        most[y] = max(most[y], n)
    return {i: (n_a, n_b, n_groups, len(links), sum(linked[x] == most[x[1]] for x in links), sum(linked[x] for x in links), H(groups) if groups else "")
            for i, (n_a, n_b, n_groups, links, groups) in found.items()}


def test_alignment_equals_a_plain_version(spark, folder):
    texts = ["Hello world, hello words.", None, "", " ", "  two  spaces\n\nand lines\t", "żółć 日本語 🙂 ▁", "<|endoftext|> </s> <0x41>", "x" * 300,
             "Hello world, hello words.", "12345 it's they'll", "a b é", "\x00 zero"]
    rows = [doc(i, t) for i, t in enumerate(texts)]
    got = {r.doc_id: tuple(r)[1:] for r in queries.token_alignment_digests(spark, folder(rows)).collect()}
    assert got == plain_alignment(rows)


def test_words_encoded_alone_give_the_tokens_of_the_whole_text(spark, sf001):
    read = lambda name: queries.vocabulary(name=name)
    pair = token_alignment.TokenPair(read("byte_bpe_50k.json"), read("piece_bpe_32k.model"))
    a_model = Tokenizer.from_str(read("byte_bpe_50k.json").decode())
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_proto=read("piece_bpe_32k.model"))
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect() if r.text]
    for text in texts:
        a, b = pair.encode(text)
        if len(a):
            assert a.tolist() == a_model.encode(f" {text}", add_special_tokens=False).ids and b.tolist() == b_model.encode(text)
        else:
            whole = "".join(b_model.id_to_piece(i) for i in b_model.encode(text)).replace("▁", " ")
            assert whole != f" {text}"


def test_very_long_runs_are_encoded(spark, frame):
    read = lambda name: queries.vocabulary(name=name)
    pair = token_alignment.TokenPair(read("byte_bpe_50k.json"), read("piece_bpe_32k.model"))
    for text in ("^" * 300_000, " " * 300_000, "ab" * 200_000):
        a, b = pair.encode(text)
        assert len(a) == 0 or pair.a_length[a].sum() == pair.b_length[b].sum() == len(text) + 1
    assert token_alignment.Alignment(frame([]), read("byte_bpe_50k.json"), read("piece_bpe_32k.model")).groups().count() == 0


# Byte model ----------------------------------------------------------------------------------------------------------


def plain_context_model(train, text, depth):
    """Context-tree weighting by its definition: the weight of the tree after one more decision over its weight before."""
    counts = defaultdict(lambda: [0, 0])

    def nodes(before, byte):
        for k in range(8):
            for d in range(depth + 1):
                yield (before[len(before) - d :], 1 << k | byte >> 8 - k), byte >> 7 - k & 1

    walk = lambda t: ((b"\xff" * depth + t + b"\xff")[i : i + depth + 1] for i in range(len(t) + 1))
    for t in train:
        for run in walk(t):
            for node, bit in nodes(run[:-1], run[-1]):
                counts[node][bit] += 1
    children = defaultdict(set)
    for context, node in list(counts):
        if context:
            children[context[1:], node].add((context, node))

    def weight(key, extra=None):
        zeros, ones = counts.get(key, (0, 0))
        on_way = extra is not None and extra[0].endswith(key[0])
        if on_way:
            zeros, ones = zeros + (extra[1] == 0), ones + (extra[1] == 1)
        own = lgamma(zeros + 0.5) + lgamma(ones + 0.5) - lgamma(zeros + ones + 1) - log(pi)
        if len(key[0]) == depth:
            return own
        below = set(children.get(key, ()))
        if on_way:
            below.add((extra[0][depth - len(key[0]) - 1 :], key[1]))
        longer = sum(weight(c, extra) for c in below)
        return max(own, longer) + log((exp(-abs(own - longer)) + 1) / 2)

    total = 0.0
    for run in walk(text):
        for k in range(8):
            node, bit = 1 << k | run[-1] >> 8 - k, run[-1] >> 7 - k & 1
            total += weight((b"", node), (run[:-1], bit)) - weight((b"", node))
    return total / log(10)


def test_scores_equal_a_plain_version(spark, folder):
    import zlib
    texts = ["The cat sat.", None, "", "the cat  SAT", "a dog sat\non the cat", "Zebra żółć", "the the the", "cat", "the cat", "dogs and cats " * 3, "unseen?"]
    rows = [doc(i, t) for i, t in enumerate(texts)]
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))}
    assert any(held_out.values())
    small = {i: "".join(c.lower() if c < "\x7f" else c for c in t or "").encode() for i, t in enumerate(texts)}
    train = [t for i, t in small.items() if not held_out[i]]
    counts = Counter(w for t in train for w in [*t.split(), None])
    size = sum(counts.values())
    got = {r.doc_id: r for r in queries.text_scores(spark, folder(rows)).collect()}
    assert len(got) == len(texts)
    for i, t in small.items():
        words, r = [*t.split(), None], got[i]
        base = sum(log10((counts[w] + 1) / (size + len(counts) + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[i], len(words), sum(counts[w] > 0 for w in words), size)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(plain_context_model(train, t, 4), rel=1e-6)


def test_blocks_and_parts_do_not_change_scores(spark, frame, babble, monkeypatch):
    docs = frame([(i, babble(60)) for i in range(40)] + [(None, "x"), (7, None), (7, None)])
    whole = sorted(map(tuple, context_model.score_texts(docs, F.col("doc_id") % 3 > 0).collect()), key=repr)
    run = context_model.byte_runs(b"abcdefgh", 3)
    assert len(np.concatenate(list(run))) == 9
    monkeypatch.setattr(context_model, "PART", 100)
    many = sorted(map(tuple, context_model.score_texts(docs.coalesce(1), F.col("doc_id") % 3 > 0).collect()), key=repr)
    assert [r[:5] for r in whole] == [r[:5] for r in many]
    assert np.allclose([r[5:] for r in whole], [r[5:] for r in many])
    assert context_model.score_texts(docs.limit(0)).count() == 0


def test_the_model_predicts_held_out_texts_better_than_word_counts(spark, sf001):
    docs = spark.read.parquet(os.path.join(os.path.dirname(sf001), "sf0.1", "documents.parquet"))
    out = context_model.score_texts(docs, F.col("doc_id") % 7 > 0, depth=5).where("not learned").agg(F.sum("score"), F.sum("base_score"), F.avg("bits_per_byte")).first()
    assert out[0] > out[1] and out[2] < 2.5
