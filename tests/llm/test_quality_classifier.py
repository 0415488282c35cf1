"""The quality classifier on made-up good and poor texts."""

import random
import zlib

import numpy as np

from basketry.llm import quality_classifier

WORDS = "the river ran slow past quiet fields and old stone walls where seven lamps burned over paper glass copper wind".split()


def prose(draw, n):
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", ".\n"]) for _ in range(n))


def poor(draw, n):
    return draw.choice([prose(draw, n).upper().replace(" ", "!! "), " | ".join(prose(draw, n).split()), "buy now " * n, "%%$ ".join(prose(draw, n).split())])


def labelled(spark, n_poor=80):
    draw = random.Random(2)
    texts = [(i, (poor if i < n_poor else prose)(draw, draw.choice([8, 60, 400])), "good") for i in range(400)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, score string")
    return documents, spark.createDataFrame([(i, int(i >= n_poor), None) for i, _, _ in texts], "doc_id long, quality int, text string")


def test_held_out_texts_are_told_apart(spark):
    rows = quality_classifier.score_quality(*labelled(spark)).collect()
    assert len(rows) == 400 and all(row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0) for row in rows)
    held = [row for row in rows if row["held_out"]]
    assert np.mean([row["predicted"] == (row["doc_id"] >= 80) for row in held]) >= 0.95
    assert all(row["predicted"] == (row["score"] >= 0.3) and 0 <= row["score"] <= 1 for row in rows)


def test_held_out_labels_change_no_score(spark):
    documents, labels = labelled(spark)
    turned = labels.selectExpr("doc_id", "if(crc32(cast(doc_id as string)) % 5 = 0, 1 - quality, quality) quality")
    scores = [{row["doc_id"]: round(row["score"], 9) for row in quality_classifier.score_quality(documents, given).collect()} for given in (labels, turned)]
    assert scores[0] == scores[1]


def test_odd_texts_and_labels(spark):
    texts = [None, "", " \n ", "x" * 300_000, "日本語 текст 🙂", "a b", "a b"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality_classifier.score_quality(documents, spark.createDataFrame([(0, None), (99, 1)], "doc_id long, quality int")).collect()
    assert len(rows) == len(texts) and {row["score"] for row in rows} == {0.5}
    _, labels = labelled(spark)
    one_class = quality_classifier.score_quality(labelled(spark)[0], labels.where("quality = 1")).collect()
    assert all(np.isfinite(row["score"]) and row["score"] > 0.5 for row in one_class)
    assert quality_classifier.score_quality(documents.limit(0), labels).count() == 0


def test_density_ratio_matches_the_formula():
    draw = np.random.default_rng(1)
    classes = [draw.normal(size=(5000, 3)) @ np.diag([1, 2, 0.5]) + 1, draw.normal(size=(20000, 3))]
    model = quality_classifier.fit_discriminant(np.array([len(c) for c in classes]), np.array([c.sum(axis=0) for c in classes]), np.array([c.T @ c for c in classes]))
    point, densities = np.array([[0.5, 1.0, 0.2]]), []
    for rows in classes:
        covariance, away = np.cov(rows.T), point[0] - rows.mean(axis=0)
        densities.append(len(rows) * np.exp(-0.5 * away @ np.linalg.solve(covariance, away)) / np.sqrt(np.linalg.det(covariance)))
    assert abs(model.scores(point)[0] - densities[1] / sum(densities)) < 0.02
