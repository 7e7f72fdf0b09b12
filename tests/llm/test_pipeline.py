"""The corpus pipeline on made-up documents and on the small tables."""

import os
from functools import partial

import numpy as np

import corpus_pipeline as P


def sentences(rng, n):
    words = np.array("the of and with that which have been people water another through under river".split())
    return " ".join(rng.choice(words, n))


def test_stages_act_on_what_they_should(spark):
    rng = np.random.default_rng(8)
    passage = sentences(rng, 80)
    texts = [sentences(rng, 200) for _ in range(12)]
    texts[3] = texts[2] + " end"  # a near copy
    texts[5] += f"\n{passage}"
    texts[7] += f"\n{passage}"
    texts[8] += " password = 'abcdefghij0123456789'"  # made up
    texts += [None, "", "1234 5678"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    steps = {name: partial(stage, spark) for name, stage in P.STAGES}
    known = steps["language"](docs, "").cache()
    assert sorted(r.doc_id for r in known.collect()) == list(range(12))
    single = steps["near_copies"](known, "").cache()
    assert sorted(r.doc_id for r in single.collect()) == [i for i in range(12) if i != 3]
    cut = {r.doc_id: r for r in steps["repeated_passages"](single, "").collect()}
    assert passage in cut[5].text and passage[60:-60] not in cut[7].text and cut[0].text == texts[0]
    assert all(r.n_chars == len(r.text) for r in cut.values())
    clean = {r.doc_id: r for r in steps["secrets"](single, "").collect()}
    assert clean[8].text.endswith(" [secret]'") and clean[0].text == texts[0]
    wide = single.selectExpr("*", "1 redacted", "2 spans")
    assert [(r.redacted, r.spans) for r in steps["secrets"](wide, "").collect()] == [(1, 2)] * 11
    for name in list(steps)[:-1]:
        assert steps[name](docs, "").columns == docs.columns
        assert steps[name](docs.limit(0), "").count() == 0
    assert {r.doc_id for r in steps["packing"](docs, "").collect()} == set(range(15))


def test_run(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    pieces = P.run(spark, folder)
    assert pieces.select("doc_id").distinct().count() > 500
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
