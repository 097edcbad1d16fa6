"""Mixtures: targets met, bounds kept, the same result for any partitions."""

import pytest
from pyspark.sql import functions as F

from denialkit.llm.mixing import mix_documents, share_out, word_count
from tests.llm.texts import SCHEMA, SPECIAL, odd_documents, prose


def test_shares_stop_at_the_most_a_group_can_give():
    sizes = {"a": 10, "b": 100, "c": 100, None: 0}
    got = share_out(sizes, {"a": 5, "b": 2, "c": 1, None: 5}, total=210, most=2)
    assert got == {"a": 20, None: 0, "b": pytest.approx(380 / 3), "c": pytest.approx(190 / 3)}
    assert share_out({"a": 1}, {"a": 1}, total=9, most=2) == {"a": 2}


def test_words_are_runs_without_white_space(spark):
    rows = spark.createDataFrame([(t, len((t or "").replace(" ", "x").split())) for t in [*SPECIAL, prose(5000, 1)]],
                                 "text string, n long")
    assert rows.where(word_count(F.col("text")) != F.col("n")).count() == 0


def corpus(spark, n=400):
    rows = [(i, prose(3 + i * 7 % 90, i), (None, "a", "b", "b")[i % 4], "x", str(i % 3), 1, "z", "m") for i in range(n)]
    return spark.createDataFrame(rows + odd_documents(long=30)[:4], SCHEMA).withColumn(
        "source", F.when(F.col("source").isin("a", "b"), F.col("source")))


def words_by(docs, column):
    return {r[0]: r[1] for r in docs.groupBy(column).agg(F.sum(word_count(F.col("text")))).collect()}


def test_groups_meet_their_targets(spark):
    docs = corpus(spark)
    size = words_by(docs, "source")
    targets = {"a": 1.7 * size["a"], "b": 0.3 * size["b"], None: 2.0 * size[None]}
    mixed = mix_documents(docs, {"source": targets}).cache()
    assert mixed.count() == docs.count()
    taken = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum("taken")).collect()}
    assert all(abs(taken[s] - targets[s]) <= 2 for s in targets)
    assert mixed.where("copies < 0 or copies > 2 or taken != size * copies or size = 0 and copies > 0").count() == 0
    again = mix_documents(docs.repartition(7), {"source": targets})
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))


def test_two_columns_are_balanced_together(spark):
    docs = (corpus(spark).where("text is not null").drop("id")
            .withColumns({"lang": F.pmod("doc_id", F.lit(3)), "prior": F.when(F.col("doc_id") > 200, 1.2).otherwise(0.4)}))
    total = sum(words_by(docs, "source").values())
    wanted = {"source": {"a": .4 * total, "b": .3 * total, None: .3 * total},
              "lang": {0: .5 * total, 1: .3 * total, 2: .2 * total}}
    mixed = mix_documents(docs, wanted, base_column="prior").cache()
    for column, per in wanted.items():
        taken = {r[0]: r[1] for r in mixed.groupBy(column).agg(F.sum("taken")).collect()}
        assert all(abs(taken[g] / per[g] - 1) < .02 for g in per)
    rates = {r[0]: r[1] for r in mixed.where("size > 0").groupBy(F.col("id") > 200).agg(F.avg("rate")).collect()}
    assert rates[True] > 1.5 * rates[False]


def test_faulty_targets_are_refused(spark):
    docs = corpus(spark, 20)
    with pytest.raises(Exception, match="no target for source"):
        mix_documents(docs, {"source": {"a": 1, None: 1}})
    with pytest.raises(ValueError, match="no document rates"):
        mix_documents(docs, {"source": {"a": 1e6, "b": 1, None: 1}})


def test_empty_table(spark):
    assert mix_documents(corpus(spark).limit(0), {"source": {"a": 0, "b": 0, None: 0}}).count() == 0
