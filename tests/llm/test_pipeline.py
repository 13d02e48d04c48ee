"""The stages of the corpus pipeline on a table with added rows, which are made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir
from tickwise.sources.tables import read_table

SCALE = "sf0.001"
NEW = 10**9  # ids from here on are added rows


@pytest.fixture(scope="module")
def docs(spark):
    """The documents, a near copy, a benchmark copy, a made-up secret, repeated, NULL and empty rows, clashing columns."""
    table = read_table(spark, data_dir(SCALE), "documents")
    long = table.where("n_chars > 900").orderBy("doc_id").select("text").first().text
    item = read_table(spark, data_dir(SCALE), "benchmark").where("size(split(text, ' ')) > 13").orderBy("item_id").first().text
    rows = [(NEW, long + " one more"), (NEW + 1, item), (NEW + 2, "Set password = hunter2hunter2 and go on."), (NEW + 3, None),
            (NEW + 4, ""), (None, "a text without an id"), (NEW + 5, "twice the same row"), (NEW + 5, "twice the same row")]
    added = spark.createDataFrame(rows, "doc_id long, text string")
    both = table.unionByName(added, allowMissingColumns=True)
    for name in ("id", "h", "words", "start", "spans", "n", "hits", "kept"):
        both = both.withColumn(name, F.lit("extra"))
    return both.persist()


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stage(spark, docs, name, stage):
    found = stage(spark, docs, data_dir(SCALE)).persist()
    empty = stage(spark, docs.limit(0), data_dir(SCALE))
    assert empty.isEmpty() and empty.columns == found.columns
    before, after = ids(docs), ids(found)
    if name == "packing":
        assert set(after) == set(before)
        assert found.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()
        return
    assert found.columns == docs.columns
    if name == "quality":
        labels = read_table(spark, data_dir(SCALE), "labels").where("quality = 1").join(docs, "doc_id")
        kept = labels.join(found.select("doc_id"), "doc_id", "left_semi").count()
        assert kept >= 0.95 * labels.where("size(split(text, ' ')) >= 60").count()
        assert NEW + 4 not in after and len(after) < len(before)
    elif name == "near_duplicates":
        assert NEW not in after and after.count(NEW + 5) == 1
        assert {NEW + 1, NEW + 2, NEW + 3, NEW + 4, None} <= set(after)
    elif name == "decontamination":
        assert NEW + 1 not in after and after.count(NEW + 5) == 2
        assert {NEW + 2, NEW + 3, NEW + 4, None} <= set(after)
    else:
        assert after == before
        assert found.where(F.col("doc_id") == NEW + 2).first().text == "Set [assign] and go on."


def test_all_stages_in_order(spark):
    pieces = corpus_pipeline.run(spark, data_dir(SCALE)).persist()
    of_document = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"))
    assert not pieces.isEmpty() and of_document.where("n != tokens").isEmpty()
