import random

from pyspark.sql import functions as F

from demandflow.llm import quality, toxicity

RNG = random.Random(11)


def prose(n):
    """Made-up words of pseudo-random syllables."""
    return " ".join("".join(RNG.choices(["an", "the", "ro", "li", "sta"], k=RNG.randint(1, 4))) for _ in range(n))


def test_toxic_sentences_are_learned_from_document_labels(spark, frame):
    rows = [(i, f"{prose(12)}. {prose(5)} {'grobnik' if i % 4 == 0 else ''} {prose(4)}! {prose(9)}.") for i in range(400)]
    odd = [(900, None), (901, ""), (902, "Grobnik"), (None, "a grobnik."), (903, "fine words. " * 4000)]
    docs = frame(rows + odd).withColumnRenamed("lang", "score")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None), (7, 0)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    found = {r.doc_id: r for r in scored}
    assert len(scored) == 405 and all((found[i].score >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert [round(found[i].score) for i in (900, 901, 902, None, 903)] == [0, 0, 1, 1, 0]
    place = found[300].offending[0]
    assert len(found[300].offending) == 1 and "grobnik" in found[300].text[place.begin : place.end]


def test_class_shares_do_not_depend_on_the_sample(spark, frame):
    # Made-up labels: of 400 documents with the word a quarter is toxic.
    docs = frame([(i, "plain grobnik text" if i < 400 else "plain text") for i in range(1000)])
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(1000)], "doc_id long, toxic int")
    scored = toxicity.score(docs.where("doc_id = 1"), toxicity.train(docs, labels, most_of_a_class=100)).first()
    assert 0.1 < scored.score < 0.45


def test_no_labels_call_nothing_toxic(spark, frame):
    docs = frame([(1, "any text"), (2, None)])
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.score < 0.01 for r in toxicity.score(docs, model).collect())
    assert toxicity.score(frame([]), model).count() == 0


def test_quality_keeps_prose_and_drops_junk(spark, frame):
    junk = lambda i: "Buy " * 80 if i % 2 else " ".join(w + "%%%" for w in prose(40).split())
    rows = [(i, junk(i // 5) if i % 5 == 0 else prose(60) + ".") for i in range(300)] + [(900, None), (None, prose(60)), (7, prose(60))]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(200)] + [(3, None)], "doc_id long, quality int")
    kept = quality.good_documents(frame(rows), labels, F.col("source"), F.col("lang")).collect()
    ids = {r.doc_id for r in kept}
    assert {i for i in range(200, 300) if i % 5} <= ids and not {i for i in range(200, 300) if i % 5 == 0} & ids
    assert all(0 <= r.path_rate <= 1 and r.quality >= 0.5 for r in kept)
    assert quality.good_documents(frame([]), labels, F.col("source"), F.col("lang")).count() == 0
