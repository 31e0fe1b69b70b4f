"""Samples of labelled texts, on made-up rows."""

from pyspark.sql import functions as F

from spendlens.llm import toxicity, training


def test_sampled_texts_are_whole_and_bounded_together(spark, monkeypatch):
    long = "word " * 10_000 + "end"
    documents = spark.createDataFrame([(1, long, 0), (2, "b", 0), (2, "bb", 0), (3, "c", 0), (4, "d", 0), (5, None, 0), (None, "n", 0)],
                                      "doc_id long, text string, size int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, 0), (5, 1), (6, 1), (3, None)], "doc_id long, toxic int")
    unseen = F.col("doc_id") == 4
    texts, y, weights = training.labelled_sample(documents, labels, "toxic", unseen)
    assert dict(zip(texts, y.tolist())) == {long: 1, "b": 0, "bb": 0, "c": 1} and len(weights) == 4
    monkeypatch.setattr(training, "SAMPLE_BYTES", 1000)
    assert training.labelled_sample(documents, labels, "toxic", unseen)[0] == ["b", "bb", "c"]
    assert training.labelled_sample(documents.limit(0), labels, "toxic", unseen)[0] == []
    assert training.labelled_sample(documents, labels.limit(0), "toxic", unseen)[0] == []


def test_long_words_are_compared_like_short_ones():
    insult = b"made" * 30  # a made-up word of 120 letters
    distance = toxicity.CompressionDistance([insult], [b"plain"])
    assert distance[insult] and not distance[b"plain"] and not distance[b"other" * 30]
