"""Language identification: held-out accuracy, rejection and odd rows."""

import os

import numpy as np
from pyspark.sql import functions as F

from dayloom.llm import language
from dayloom.llm.queries import document_languages

# Made-up sentences from small word lists stand for four languages.
WORDS = {
    "en": "the of and with that which have been people water another through".split(),
    "de": "der die und nicht wurde zwischen straße schön mädchen auch über haben".split(),
    "fr": "le les une dans être avec pour très français leur où ils".split(),
}


def sample(n, seed):
    rng = np.random.default_rng(seed)
    names = rng.choice(list(WORDS), n)
    return [" ".join(rng.choice(WORDS[x], rng.integers(3, 60))) for x in names], names.tolist()


def test_held_out_accuracy_and_calibration(documents):
    model = language.train(*sample(600, 1))
    texts, names = sample(300, 2)
    rows = [*enumerate(texts), (300, None), (301, ""), (302, "12 .. 4"), (303, "½ ② ²"), (None, texts[0]), (0, texts[0])]
    got = language.identify(documents(rows), model).select("row.doc_id", "lang_pred", "score", "accepted").collect()
    assert len(got) == len(rows)
    right = [r.lang_pred == names[r.doc_id] for r in got if r.doc_id is not None and r.doc_id < 300]
    assert np.mean(right) > 0.98
    odd = [r for r in got if r.doc_id is not None and r.doc_id >= 300]
    assert [(r.lang_pred, r.score, r.accepted) for r in odd] == [("und", 0.0, False)] * 4
    assert all(0 <= r.score <= 1 for r in got)
    assert np.mean([r.accepted for r in got if r.doc_id is None or r.doc_id < 300]) > 0.98


def test_no_model_and_no_rows(documents):
    assert [r.lang_pred for r in language.identify(documents([(1, "word")]), None).collect()] == ["und"]
    assert language.identify(documents([]), None).count() == 0
    assert language.labelled_sample(documents([]), F.lit(True)) == ([], [])


def test_documents_outside_the_training_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(truth, "doc_id").where("held_out")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 200 and right > 0.97
