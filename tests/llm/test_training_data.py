"""Source mixing, toxicity, language-model scores and the whole pipeline on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lexicount.llm import masked_lm, mixing, toxicity

WORDS = ["river", "stone", "green", "window", "paper", "quiet", "seven", "morning", "letter", "garden", "north", "cloud"]


def sentence(draw, n):
    return " ".join(draw.choices(WORDS, k=n))


# ------------------------------------------------------------------ mixing

@pytest.fixture(scope="module")
def sources(spark):
    rows = [(i, "big" if i % 10 else "small", "x" * 10, 5) for i in range(20_000)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, copy int")


def test_mix_meets_the_weights(sources):
    mixed = mixing.mix(sources, {"big": 0.3, "small": 0.7})
    got = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert got["small"] / 14_000 == pytest.approx(1, abs=0.05)
    assert got["big"] / 6_000 == pytest.approx(1, abs=0.05)
    assert mixed.columns == ["doc_id", "source", "text", "copy"]


def test_numbers_of_copies_follow_the_poisson_distribution(sources):
    mixed = mixing.mix(sources, {"small": 1.0}, growth=0.2)  # 2 copies of each on average
    copies = np.array([r["count"] for r in mixed.groupBy("doc_id").count().collect()])
    assert 1 - len(copies) / 2000 == pytest.approx(np.exp(-2), abs=0.03)
    assert (copies == 2).sum() / 2000 == pytest.approx(2 * np.exp(-2), abs=0.04)
    # Large means are drawn in parts.
    many = mixing.mix(sources.where("source = 'small'"), {"small": 1.0}, growth=30.0).groupBy("doc_id").count()
    mean, spread = many.agg(F.avg("count"), F.var_samp("count")).collect()[0]
    assert mean == pytest.approx(30, abs=0.6)
    assert spread == pytest.approx(30, abs=4)


def test_mix_does_not_depend_on_partitions(sources):
    def rows(df):
        return sorted(map(tuple, mixing.mix(df, seed=3).select("doc_id", "copy").collect()))

    assert rows(sources) == rows(sources.repartition(7))


def test_rows_without_an_id_draw_one_by_one(spark, sources):
    nameless = sources.withColumn("text", F.concat("text", "doc_id")).withColumn("doc_id", F.lit(None).cast("long"))
    mixed = mixing.mix(nameless, {"small": 1.0}, growth=0.1)  # one copy of each on average
    copies = np.array([r["count"] for r in mixed.groupBy("text").count().collect()])
    assert 1 - len(copies) / 2000 == pytest.approx(np.exp(-1), abs=0.05)
    assert copies.sum() / 2000 == pytest.approx(1, abs=0.1)
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # small partitions would become one
    spark.conf.set(joined, "false")
    try:
        assert mixed.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset(joined)


def test_mix_of_odd_rows(spark):
    schema = "doc_id long, source string, text string"
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0
    rows = [(i, None, None) for i in range(200)] + [(None, "a", "t")]
    got = mixing.mix(spark.createDataFrame(rows, schema)).where("source IS NULL").count()
    assert 140 < got < 260


# ------------------------------------------------------------------ toxicity

def test_network_gradients_match_differences():
    random_ = np.random.default_rng(1)
    network = toxicity.Network()
    network.p = {k: v.astype(np.float64) + 0.1 for k, v in network.p.items()}
    x = random_.standard_normal((3, 6, toxicity.INPUTS))
    there = np.arange(6) < np.array([[6], [4], [1]])
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        chance = network.forward(x, there)[0]
        return -(labels * np.log(chance) + (1 - labels) * np.log(1 - chance)).sum()

    chance, saved = network.forward(x, there)
    gradients = network.gradients(saved, chance - labels)
    for name, values in network.p.items():
        at = tuple(random_.integers(0, n) for n in values.shape)
        values[at] += 1e-4
        above = loss()
        values[at] -= 2e-4
        below = loss()
        values[at] += 1e-4
        assert gradients[name][at] == pytest.approx((above - below) / 2e-4, abs=2e-3), name


def insulted(draw, n_texts):
    """Made-up texts for the test: half of them hold one insult among ordinary words."""
    labels = [k % 2 for k in range(n_texts)]
    texts = []
    for label in labels:
        words = draw.choices(WORDS, k=draw.randint(5, 200))
        if label:
            words[draw.randrange(len(words))] = draw.choice(["idiot", "Moron!", "scum,"])
        texts.append(" ".join(words))
    return texts, labels


def test_toxicity_of_held_out_texts():
    draw = random.Random(2)
    model = toxicity.train(*insulted(draw, 600))
    texts, labels = insulted(draw, 300)
    scores = model.score([*texts, "", None, "morning " * 50_000, "morning " * 50_000 + "idiot"])
    right = (scores[:300] >= toxicity.THRESHOLD) == np.array(labels)
    assert right.mean() > 0.97
    assert scores[300] == pytest.approx(scores[301], abs=1e-4)
    assert scores[300] < toxicity.THRESHOLD
    assert scores[302] < toxicity.THRESHOLD <= scores[303]


def test_toxicity_with_one_class_or_no_labels():
    assert toxicity.train([], []).score(["a"])[0] < toxicity.THRESHOLD
    assert toxicity.train(["a", "b"] * 4, [1] * 8).score(["a"])[0] > toxicity.THRESHOLD


# ------------------------------------------------------------------ language model

def test_orderly_texts_are_likelier_than_shuffled_ones(spark):
    draw = random.Random(3)
    line = "the quiet river runs north past seven green stones every morning"
    rows = [(i, " ".join([line] * draw.randint(2, 6)), "") for i in range(400)]
    mixed_up = line.split()
    for i in range(400, 420):
        draw.shuffle(mixed_up)
        rows.append((i, " ".join(mixed_up * 4), ""))
    rows += [(900, "", ""), (901, None, ""), (None, line, "")]
    scores = masked_lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"))
    got = {r.doc_id: r for r in scores.collect()}
    assert len(got) == len(rows)
    usual = [got[i].mean_log_likelihood for i in range(400)]
    assert max(got[i].mean_log_likelihood for i in range(400, 420)) < min(usual)
    assert (got[900].n_tokens, got[900].log_likelihood, got[900].mean_log_likelihood) == (0, 0.0, None)
    assert got[901].log_likelihood == 0.0
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert masked_lm.score_texts(empty).count() == 0


def test_training_masks_every_token_once():
    ids = np.arange(2500)
    vocabulary = masked_lm.Vocabulary(np.ones(2500))
    texts = [ids[:1], ids[1:11], ids[:0], ids]
    seen = []
    for turn in range(masked_lm.TURNS):
        batches = list(masked_lm.in_batches(masked_lm.masked(t, turn, vocabulary) for t in texts))
        assert max(len(target) for _, target in batches) <= masked_lm.BATCH
        seen += [tuple(row) for rows, _ in batches for row in rows.tolist()]
    wanted = [tuple(row) for t in texts for row in masked_lm.neighbours_of(vocabulary.row[t]).tolist()]
    assert sorted(seen) == sorted(wanted)


def trained_on_pairs():
    """Rare tokens of equal frequency: the lower half stands between 0s, the upper half between 1s."""
    counts = np.full(6000, 3.0)
    counts[:2] = 10_000
    network = masked_lm.Network(masked_lm.Vocabulary(counts))
    rare = np.random.default_rng(5).permutation(np.arange(5000, 5400).repeat(40))
    ids = np.stack([rare >= 5200, rare], axis=1).ravel()
    near = masked_lm.neighbours_of(network.vocabulary.row[ids])[1::2]
    network.fit(masked_lm.in_batches(iter([(near, rare)])))
    return network, near, rare


def test_probabilities_of_all_tokens_add_up():
    network, near, _ = trained_on_pairs()
    for around in near[[0, 1, 50]]:
        chances = np.exp(network.log_probabilities(np.tile(around, (6000, 1)), np.arange(6000)).astype(np.float64))
        assert chances.min() > 0
        assert chances.sum() == pytest.approx(1, abs=1e-3)


def test_untrained_probabilities_are_frequencies():
    counts = np.random.default_rng(5).integers(0, 50, 6000).astype(float)
    network = masked_lm.Network(masked_lm.Vocabulary(counts))
    near = masked_lm.neighbours_of(network.vocabulary.row)
    wanted = (counts + 0.5) / (counts + 0.5).sum()
    assert np.exp(network.log_probabilities(near, np.arange(6000))) == pytest.approx(wanted, rel=1e-3)


def test_neighbours_decide_between_rare_tokens_of_equal_frequency():
    network, near, rare = trained_on_pairs()
    fitting = network.log_probabilities(near, rare)
    wrong = network.log_probabilities(near, np.where(rare < 5200, rare + 200, rare - 200))
    assert (fitting > wrong).mean() > 0.95
    assert (fitting - wrong).mean() > 1


def test_tree_gradients_match_differences():
    random_ = np.random.default_rng(6)
    network, near, rare = trained_on_pairs()
    near, rare = near[:5], rare[:5]
    network.p = {k: v.astype(np.float64) for k, v in network.p.items()}
    to_sum, nodes, by_node, _ = network.gradients(near, rare)

    def slope(name, at):
        network.p[name][at] += 1e-2
        above = network.log_probabilities(near, rare).mean()
        network.p[name][at] -= 2e-2
        below = network.log_probabilities(near, rare).mean()
        network.p[name][at] += 1e-2
        return (below - above) / 2e-2

    for i in random_.integers(0, masked_lm.HIDDEN, 4):
        assert to_sum.sum(axis=0)[i] == pytest.approx(slope("b", i), abs=2e-3)
        assert by_node[i, i] == pytest.approx(slope("w", (nodes[i], i)), abs=2e-3)


# ------------------------------------------------------------------ pipeline

def test_one_row_of_each_group_of_near_copies_stays(spark):
    draw = random.Random(6)
    texts = [sentence(draw, 60) for _ in range(5)]
    rows = [(7, texts[0]), (7, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (4, texts[2] + " end"),
            (9, texts[3]), (9, texts[4]), (8, texts[4] + " end"), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    wanted = [(7, texts[0]), (None, texts[1]), (4, texts[2] + " end"), (9, texts[3]), (8, texts[4] + " end"),
              (None, None), (None, None)]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, wanted))


def test_pipeline(spark, tmp_out):
    draw = random.Random(4)
    texts, toxic = insulted(draw, 400)
    texts = [t if y else sentence(draw, 60) for t, y in zip(texts, toxic, strict=True)]
    shared = sentence(draw, 40)
    clean = [i for i, y in enumerate(toxic) if not y]
    texts[clean[1]] = texts[clean[0]] + " end"           # a near copy
    texts[clean[3]] = f"{texts[clean[3]]} {shared} one"   # a passage that two documents share
    texts[clean[4]] = f"{texts[clean[4]]} {shared} two"
    rows = [(i, "en", f"s{i % 3}", t, len(t)) for i, t in enumerate(texts)] + [(900, None, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, n_chars long")
    documents.write.parquet(f"{tmp_out}/documents.parquet")
    spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int").write.parquet(f"{tmp_out}/labels.parquet")

    stages = dict(corpus_pipeline.STAGES)
    kept = stages["toxicity"](spark, documents, tmp_out)
    assert kept.columns == documents.columns
    left = {r.doc_id for r in kept.collect()}
    assert len(left & {i for i, y in enumerate(toxic) if y}) <= 10
    assert len(left & set(clean)) >= 190
    clashing = documents.selectExpr("*", "'a' AS score", "'b' AS predicted", "'c' AS held_out", "'d' AS copy")
    for stage in ("toxicity", "source_mixing"):
        got = stages[stage](spark, clashing, tmp_out)
        assert got.columns == clashing.columns
        assert {tuple(r) for r in got.select("score", "predicted", "held_out", "copy").collect()} == {("a", "b", "c", "d")}
    once = {r.doc_id for r in stages["near_copies"](spark, documents, tmp_out).collect()}
    assert set(range(400)) - once == {clean[1]}
    cut = {r.doc_id: r for r in stages["repeated_passages"](spark, documents, tmp_out).collect()}
    assert shared in cut[clean[3]].text
    assert shared not in cut[clean[4]].text
    assert cut[clean[4]].n_chars == len(cut[clean[4]].text)

    out = corpus_pipeline.run(spark, tmp_out)
    assert {r.doc_id for r in out.select("doc_id").distinct().collect()} <= left - {clean[1]}
    assert out.where("NOT exact").count() == 0
