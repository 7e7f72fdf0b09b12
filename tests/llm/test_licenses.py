"""Licence notices in made-up texts."""

import textwrap

import pytest

from dayloom.llm import licenses

PLAIN = ["The river ran past the old mill", "People were free to walk in the public park", "A new version of the story"]


@pytest.fixture(scope="module")
def model():
    return licenses.train(PLAIN)


def test_held_out_notices_and_ordinary_text(model):
    import numpy as np

    rows, labels = licenses.examples(PLAIN, 1000, np.random.default_rng(99))
    found = [model.predict(r) for r in rows]
    right = [model.families[k] == f for (f, _), k in zip(found, labels, strict=True)]
    assert np.mean(right) > 0.97
    assert not [f for (f, p), k in zip(found, labels, strict=True) if k == len(licenses.TEMPLATES) and f != "unknown" and p > max(model.least, 0.9)]


def test_words_without_weight_for_a_family_are_unknown(model):
    for gram in model.weights:
        words = gram.split(" ")
        if model.telling.isdisjoint(words):
            assert model.predict(words)[0] == "unknown"


def test_scan(documents, model):
    text = "Story é\nReleased under the MIT License.\nthe end\n(c) me. Licensed under the Apache License, Version 2.0."
    rows = [(1, text), (1, text), (2, None), (3, ""), (None, "Licensed under CC BY-NC 4.0."), (4, "He had a driving license under the seat. " * 900)]
    rows.append((5, "This work is licensed under the GNU General Public License, version 3."))
    got = licenses.scan(documents(rows), model).collect()
    assert len(got) == len(rows)
    families = {r.doc_id: [n.family for n in r.notices] for r in got}
    assert families == {1: ["mit", "apache-2.0"], 2: [], 3: [], None: ["cc-by-nc"], 4: [], 5: ["gpl"]}
    first = next(r for r in got if r.doc_id == 1).notices[0]
    assert text[first.start : first.end] == "Released under the MIT License."
    assert licenses.scan(documents([]), model).count() == 0


@pytest.mark.parametrize("width", [30, 60, 80])
@pytest.mark.parametrize("mark", ["", " * "])
def test_wrapped_notices(documents, model, width, mark):
    notices = {f: licenses.TEMPLATES[f][-1] for f in ("mit", "bsd", "gpl", "lgpl", "apache-2.0")}
    rows, spans = [], {}
    for i, (family, notice) in enumerate(notices.items()):
        wrapped = textwrap.fill(notice + ".", width, initial_indent=mark, subsequent_indent=mark)
        before = "Copyright (c) me\nThe river ran past the old mill\n\n"
        rows.append((i, f"{before}{wrapped}\n{mark}\nA new version of the story\n"))
        spans[i] = [(family, len(before), len(before) + len(wrapped))]
    got = licenses.scan(documents(rows), model).collect()
    assert {r.doc_id: [(n.family, n.start, n.end) for n in r.notices] for r in got} == spans


def test_neighbouring_notices_stay_apart(documents, model):
    text = "Released under the MIT License. Licensed under the\nApache License, Version 2.0\nLicensed under CC BY-SA 4.0"
    (row,) = licenses.scan(documents([(1, text)]), model).collect()
    assert {n.family for n in row.notices} == {"mit", "apache-2.0", "cc-by-sa"}


def test_lookalikes_are_told_apart(documents, model):
    """Usual notices with words around them that no template has."""
    notices = {
        "agpl": "Mill is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "gpl": "Mill is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "lgpl": "Mill is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "cc-by-nd": "The photographs are licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
        "cc-by-sa": "The photographs are licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy it.",
    }
    rows = [(i, text) for i, text in enumerate(notices.values())]
    got = {r.doc_id: [n.family for n in r.notices] for r in licenses.scan(documents(rows), model).collect()}
    assert got == {i: [family] for i, family in enumerate(notices)}
