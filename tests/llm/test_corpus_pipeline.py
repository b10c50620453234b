"""Every stage of the pipeline on small made-up tables whose extra columns clash with what the operators add."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import drop_benchmark_leaks, drop_common_lines, drop_near_duplicates, drop_toxic, tokenise

CLASHING = ["text_hash", "n_lines", "n_dropped", "score", "offending", "key", "row", "drop", "fingerprint", "component_id", "others", "decoded"]


@pytest.fixture
def clashing(frame):
    """Documents with columns named like those of the operators; each holds its own name."""
    def make(rows):
        return frame(rows).withColumns({c: F.lit(c) for c in CLASHING})
    return make


def unharmed(rows):
    return all(r[c] == c for r in rows for c in CLASHING)


@pytest.fixture
def folder(spark, babble, tmp_path):
    """Made-up labels, in which the word grobnik makes a text toxic, and one benchmark item."""
    item = babble(40, 9000)
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), item


def sentences(babble, i):
    return f"{babble(9, 3000)}. {babble(4, 3000)}{' grobnik' if i % 4 == 0 else ''} {babble(4, 3000)}. {babble(30, 3000)}."


def test_toxic_documents_go(spark, clashing, babble, folder):
    docs = clashing([(i, sentences(babble, i)) for i in range(300)] + [(901, None), (None, "fine")])
    kept = drop_toxic(spark, docs, folder[0])
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {r.doc_id for r in rows} == {i for i in range(300) if i % 4} | {901, None} and unharmed(rows)


def test_common_lines_go(spark, clashing, folder):
    docs = clashing([(i, f"own line {i}\nShared line\nend {i}") for i in range(10)] + [(99, None)])
    kept = drop_common_lines(spark, docs, folder[0])
    rows = {r.doc_id: r for r in kept.collect()}
    assert kept.columns == docs.columns and unharmed(rows.values()) and len(rows) == 11
    assert all(rows[i].text == f"own line {i}\nend {i}" and rows[i].n_chars == len(rows[i].text) for i in range(10))


def test_one_document_of_every_group_stays_with_or_without_ids(spark, clashing, babble):
    a, b, c = (babble(60, 5000) for _ in range(3))
    docs = clashing([(None, a), (None, a), (None, a), (5, b), (3, b), (None, b), (10, c), (10, c)])
    kept = drop_near_duplicates(spark, docs, "").collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted([("None", a), ("3", b), ("10", c)]) and unharmed(kept)


def test_documents_with_benchmark_items_go(spark, clashing, babble, folder):
    root, item = folder
    docs = clashing([(1, f"{babble(30)} {item} {babble(30)}"), (2, babble(90)), (3, None), (None, item.upper())])
    kept = drop_benchmark_leaks(spark, docs, root)
    rows = kept.collect()
    assert {r.doc_id for r in rows} == {2, 3} and kept.columns == docs.columns and unharmed(rows)


def test_tokens_replace_columns_of_their_name(spark, clashing, folder):
    docs = clashing([(1, "some text"), (2, None), (3, "żółć 🙂\n")]).withColumns({"ids": F.lit("old"), "n_tokens": F.lit("old")})
    rows = tokenise(spark, docs, folder[0]).collect()
    assert all(r.round_trip and len(r.ids) == 4 * r.n_tokens for r in rows) and len(rows) == 3
    assert all(r[c] == c for r in rows for c in CLASHING)


def test_all_stages_follow_each_other(spark, clashing, babble, folder):
    root, item = folder
    texts = {i: sentences(babble, i) for i in range(300)}
    texts |= {401: texts[1], 402: f"{babble(40, 3000)} {item}"}
    texts = {i: f"{t}\nread more" for i, t in texts.items()}
    clashing(list(texts.items())).write.parquet(f"{root}/documents.parquet")
    rows = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in rows} == {i for i in range(300) if i % 4}
    assert all(r.text == texts[r.doc_id].removesuffix("\nread more") and r.round_trip for r in rows)
