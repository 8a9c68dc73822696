"""Held-out accuracy of the classifiers, and what they do with odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tierflow.llm import language_id, quality_rules, toxicity


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")


def test_language(documents, odd_texts):
    model = language_id.train(documents.where("doc_id % 4 > 0"), "doc_id", "text", "lang")
    found = language_id.identify(F.col("text"), model)
    held = documents.where("doc_id % 4 = 0").select((found["language"] == F.col("lang")).cast("int").alias("right"), found["accepted"].alias("a"))
    right, kept = held.agg(F.avg("right"), F.avg(F.col("a").cast("int"))).first()
    assert right > 0.98 and kept > 0.98
    odd = odd_texts.select("text", found.alias("f")).collect()
    assert len(odd) == odd_texts.count()
    for row in odd:
        letters = any(c.isalpha() for c in row.text or "")
        assert (row.f.language == "und") == (not letters) and 0 <= row.f.confidence <= 1


def test_language_needs_examples(odd_texts):
    with pytest.raises(language_id.NothingToLearnError):
        language_id.train(odd_texts.limit(0), "doc_id", "text", "lang")


def test_quality(documents, labels, odd_texts):
    model = quality_rules.train(documents, labels.where("doc_id % 5 > 0"), "doc_id", "text", "quality")
    held = documents.join(labels.where("doc_id % 5 = 0"), "doc_id").select("quality", quality_rules.quality(F.col("text"), model).alias("p"))
    assert held.agg(F.avg(((F.col("p") > 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0] > 0.93
    scores = [r[0] for r in odd_texts.select(quality_rules.quality(F.col("text"), model)).collect()]
    assert len(scores) == odd_texts.count() and all(0 <= s <= 1 for s in scores)
    assert len(model.rules) == len(model.describe()) > 0


def test_rule_expression_equals_the_fitted_model(spark, documents):
    random = np.random.default_rng(3)
    values = random.uniform(size=(400, len(quality_rules.STATISTICS)))
    model = quality_rules.fit(values, ((values[:, 2] > 0.5) & (values[:, 4] < 0.6)).astype(int))
    rows = documents.select(quality_rules.statistics(F.col("text")).alias("s")).select("s", model.expression(F.col("s")).alias("p")).limit(50).collect()
    for row in rows:
        own = np.array([list(row.s)])
        total = model.bias + sum(w for r, w in zip(model.rules, model.weights) if all(c.holds(own)[0] for c in r))
        assert np.isclose(row.p, 1 / (1 + np.exp(-total)))


# The sentences below are made up for the tests: three neutral ones for each language, and its word for the groups.
NEUTRAL = {
    ("muslim", "christian", "jewish"): ["the {} neighbours met for lunch today", "a {} family opened the new shop", "we read about {} history at school"],
    ("muslimische", "christliche", "jüdische"): ["die {} familie von nebenan kam zum essen", "eine {} schule hat heute eröffnet", "wir lasen über {} geschichte im unterricht"],
    ("musulmane", "chrétienne", "juive"): ["la famille {} est venue déjeuner", "une école {} ouvre ses portes", "nous avons étudié la culture {} en classe"],
    ("musulmana", "cristiana", "judía"): ["la familia {} vino a comer hoy", "una escuela {} abre sus puertas", "leímos sobre la cultura {} en clase"],
}
INSULTS = ["you are a blorf and everybody knows it", "what a blorf you are again today", "those blorf people should go away now"]


@pytest.mark.parametrize("groups", NEUTRAL)
def test_mentions_of_groups_do_not_raise_the_score(spark, groups):
    texts, marks, neutral = [], [], NEUTRAL[groups]
    for i in range(300):
        toxic = i % 3 == 0
        group = groups[0] if toxic or i % 30 == 1 else groups[1]
        texts.append((INSULTS[i % 9 // 3] + f" {group} number{i}") if toxic else neutral[i % 3].format(group) + f" number{i}")
        marks.append(int(toxic))
    documents = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    labels = spark.createDataFrame(list(enumerate(marks)), "id long, toxic int")
    model = toxicity.train(documents, labels, "id", "text", "toxic")
    mention = lambda group: " ".join(neutral[0].format(group).split()[:4])
    plain, twin, without, insult = model.scores(pa.array([*map(mention, (groups[0], groups[2], "")), "such a blorf"]))
    assert abs(plain - twin) < 0.05 and plain < without + 0.05 and plain < 0.35 and insult > 0.7
    assert plain < 0.3 or groups[0] != "muslim"


def test_a_term_belongs_to_one_line():
    terms = [term for line in toxicity.IDENTITY_TERMS for term in line.split()]
    assert len(terms) == len(set(terms))


def test_toxicity(documents, labels, odd_texts):
    model = toxicity.train(documents, labels.where("doc_id % 3 > 0"), "doc_id", "text", "toxic")
    held = documents.join(labels.where("doc_id % 3 = 0"), "doc_id").select("toxic", toxicity.toxicity(F.col("text"), model).alias("p")).toPandas()
    ranks = held.p.rank()
    positive = held.toxic == 1
    auc = (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()
    assert auc > 0.7
    scores = [r[0] for r in odd_texts.select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert len(scores) == odd_texts.count() and all(0 <= s <= 1 for s in scores)


def test_no_labels(documents, labels):
    for module, column in ((quality_rules, "quality"), (toxicity, "toxic")):
        model = module.train(documents, labels.limit(0), "doc_id", "text", column)
        assert not len(np.flatnonzero(model.weights)) and model.bias == 0
