"""Finds licence notices by a trained paragraph classifier, confirmed by template comparison.

A multinomial logistic regression over word n-grams gives every paragraph a licence family
or `unknown`. It is trained on notices drawn from the templates below, cut, mixed with other
words and reworded, against ordinary paragraphs. A prediction counts if its calibrated
probability is high enough and the paragraph holds most of a template of that family. Notices
may be wrapped: if no single line holds most of a template, neighbouring lines may.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_left, insort
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayloom.llm.common import map_batches

# Usual wording of short notices and of the first sentences of licence texts, by family.
TEMPLATES = {
    "agpl": ["Licensed under the GNU Affero General Public License", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org"],
    "bsd": ["Licensed under the BSD License", "Released under the BSD 3-Clause License", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "isc": ["Licensed under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["Licensed under the GNU Lesser General Public License", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}
# Ordinary sentences with words that notices use too.
OTHER = [
    "She was licensed to drive and had a new driving license", "The version of the story that was released last year", "All of this work is free and open to the public",
    "The general said that the public library is free", "Permission to use the room is granted by the person at the desk", "He was under the terms of the contract and could not modify it",
    "The source of the river and the form of the hills", "A copy of the book was lost", "Students may obtain a copy at the office in compliance with the rules",
    "This program is on television at eight", "The restaurant lost its liquor license", "A fishing license is required, and you may not use nets", "The creative work of common people",
]
UNKNOWN = "unknown"
GRAM_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
HELD = 0.7  # of a template's word pairs that a confirmed paragraph has


def grams(words: list[str]) -> set[str]:
    return {*words, *map(" ".join, zip(words, words[1:], strict=False))}


def words_of(text: str) -> list[str]:
    return GRAM_WORD.findall(text.lower())


@dataclass
class LicenseModel:
    """Sparse weights by n-gram, and the probability that a prediction must reach."""

    families: list[str]  # the last one is UNKNOWN
    weights: dict[str, np.ndarray]
    bias: np.ndarray
    least: float
    telling: frozenset[str]  # words without which every paragraph is unknown
    templates: dict[str, list[dict[tuple[str, str], list[int]]]]  # word pairs of each, with their places

    def predict(self, words: list[str]) -> tuple[str, float]:
        """The likeliest family and its probability."""
        z = self.bias + sum((self.weights[g] for g in grams(words) if g in self.weights), np.zeros(len(self.bias)))
        e = np.exp(z - z.max())
        k = int(e.argmax())
        return self.families[k], float(e[k] / e.sum())

    def confirmed(self, family: str, words: list[str]) -> float:
        """The largest share of a template's word pairs that the paragraph has."""
        pairs = set(zip(words, words[1:], strict=False))
        return max(len(t.keys() & pairs) / len(t) for t in self.templates[family])


def pair_places(words: list[str]) -> dict[tuple[str, str], list[int]]:
    """The word pairs of a template, each with all its places."""
    out: dict[tuple[str, str], list[int]] = {}
    for i, pair in enumerate(zip(words, words[1:], strict=False)):
        out.setdefault(pair, []).append(i)
    return out


def template_runs(template: dict[tuple[str, str], list[int]], pairs: list[tuple[str, str]], line: list[int]) -> list[tuple[int, int]]:
    """Runs of word pairs that hold HELD of a template, those on the fewest lines first.

    line: the line of every word. A run has its first and last pair. One on several lines takes
    in what follows or precedes in the template, too.
    """
    latest: dict[tuple[str, str], int] = {}  # last place of each pair, in order of place
    need = next(n for n in range(1, len(template) + 1) if n / len(template) >= HELD)
    places = [k for k, pair in enumerate(pairs) if pair in template]
    out = []
    for i, k in enumerate(places):
        latest.pop(pairs[k], None)
        latest[pairs[k]] = k
        if len(latest) < need:
            continue
        a, b = list(latest.values())[-need], k
        if line[a] < line[b + 1]:
            at = template[pairs[b]][0]
            for after in places[i + 1 : i + 1 + len(template)]:
                later = [p for p in template[pairs[after]] if p > at]
                if not later or line[after] > line[b + 1] + 1:
                    break
                at, b = later[0], after
            at, j = template[pairs[a]][-1], bisect_left(places, a)
            for before in reversed(places[max(0, j - len(template)) : j]):
                earlier = [p for p in template[pairs[before]] if p < at]
                if not earlier or line[before + 1] < line[a] - 1:
                    break
                at, a = earlier[-1], before
        out.append((a, b))
    return sorted(set(out), key=lambda run: (line[run[1] + 1] - line[run[0]], run[1] - run[0], run))


def overlaps(runs: list[tuple[int, int]], run: tuple[int, int]) -> bool:
    """Whether a run shares a place with one of several disjoint runs in order."""
    i = bisect(runs, run[1], key=lambda r: r[0])
    return i > 0 and runs[i - 1][1] >= run[0]


def paragraph_notices(lines: list[list[str]], model: LicenseModel) -> list[tuple[int, int, str, float, float]]:
    """Notices in the words of a paragraph's lines: first and last line, family, score and template share.

    Of notices that overlap, the one that holds most of its template's words counts.
    """
    words = [w for ws in lines for w in ws]
    if model.telling.isdisjoint(words):
        return []
    pairs = list(zip(words, words[1:], strict=False))
    held, line = set(pairs), [i for i, ws in enumerate(lines) for _ in ws]
    begins = [0, *accumulate(map(len, lines))]

    @cache
    def judged(start: int, end: int) -> tuple[str, float, float]:
        own = words[start:end]
        family, score = model.predict(own)
        return family, score, 0.0 if family == UNKNOWN else model.confirmed(family, own)

    found = []
    for family, templates in model.templates.items():
        for template in templates:
            if len(template.keys() & held) / len(template) < HELD:
                continue
            taken: list[tuple[int, int]] = []
            for a, b in template_runs(template, pairs, line):
                if overlaps(taken, (a, b)):
                    continue
                first, last = line[a], line[b + 1]
                likeliest, score, share = judged(begins[first], begins[last + 1]) if first == last else judged(a, b + 2)
                if likeliest == family and score >= model.least:
                    insort(taken, (a, b))
                    found.append((len(template.keys() & set(pairs[a : b + 1])), (a, b), (first, last, family, score, share)))
    kept: list[tuple[int, int]] = []
    notices = set()
    for _, run, notice in sorted(found, key=lambda n: (-n[0], n[1:])):
        if not overlaps(kept, run):
            insort(kept, run)
            notices.add(notice)
    return sorted(notices)


def examples(ordinary: list[str], n: int, rng: np.random.Generator) -> tuple[list[list[str]], list[int]]:
    """Made-up paragraphs: notices with lost words among others, and ordinary paragraphs."""
    families, pool = list(TEMPLATES), [w for w in (words_of(t) for t in [*OTHER, *ordinary]) if w]
    rows, labels = [], []
    for _ in range(n):
        around = pool[rng.integers(len(pool))]
        if rng.random() < 0.5:
            rows.append(around)
            labels.append(len(families))
            continue
        k = int(rng.integers(len(families)))
        notice = words_of(TEMPLATES[families[k]][rng.integers(len(TEMPLATES[families[k]]))])
        notice = [w for w in notice if rng.random() > 0.03]
        cut = int(rng.integers(min(len(around), 12) + 1))
        rows.append(around[:cut] + notice + around[cut : cut + int(rng.integers(6))])
        labels.append(k)
    return rows, labels


def train(ordinary: list[str], n: int = 6000, epochs: int = 6, seed: int = 0) -> LicenseModel:
    """Fit the classifier; `ordinary` are paragraphs without notices, of which a few hundred do.

    A fifth of the made-up paragraphs sets the least probability: the lowest at which no
    ordinary one is taken for a notice.
    """
    rng = np.random.default_rng(seed)
    rows, labels = examples(ordinary, n, rng)
    index: dict[str, int] = {}
    known = grams([]).union(*(grams(words_of(t)) for ts in TEMPLATES.values() for t in ts))
    for g in sorted(known):
        index[g] = len(index)
    at = [np.array(sorted(index[g] for g in grams(r) if g in index), int) for r in rows]
    families = [*TEMPLATES, UNKNOWN]
    w, b = np.zeros((len(index), len(families))), np.zeros(len(families))
    learned = np.arange(n) % 5 != 0
    for epoch in range(epochs):
        for i in rng.permutation(np.flatnonzero(learned)):
            z = b + w[at[i]].sum(0)
            g = np.exp(z - z.max())
            g /= g.sum()
            g[labels[i]] -= 1
            rate = 0.2 / (1 + epoch)
            w[at[i]] -= rate * g
            b -= rate * g
        w = np.sign(w) * np.maximum(np.abs(w) - 0.01, 0)  # small weights go, which keeps it sparse
    b[-1] = b.max() + 0.01  # no words at all: unknown
    margin = (w[:, :-1] - w[:, -1:]).max(1)
    weights = {g: w[i] for g, i in index.items() if w[i].any()}
    # A family can win only through an n-gram that speaks for it more than for unknown.
    telling = frozenset(g.split(" ")[-1] for g, i in index.items() if margin[i] > 0)
    templates = {f: [pair_places(words_of(t)) for t in ts] for f, ts in TEMPLATES.items()}
    model = LicenseModel(families, weights, b, 0.0, telling, templates)
    wrong = [p for i in np.flatnonzero(~learned) if labels[i] == len(TEMPLATES) for f, p in [model.predict(rows[i])] if f != UNKNOWN]
    model.least = max([0.5, *wrong])
    return model


def ordinary_paragraphs(docs: DataFrame, rows: int = 400, text_col: str = "text") -> list[str]:
    """First lines of at most `rows` documents that never speak of licences, to train against.

    `rows` bounds what the driver holds. Those with the least hash are taken, so that equal
    documents give the same model.
    """
    line = F.substring(F.split(text_col, "\n", 2)[0], 1, 1000)
    return [r[0] for r in docs.where(~F.lower(text_col).rlike("licen[sc]|copyright|permi")).select(line.alias("line")).orderBy(F.xxhash64("line"), "line").limit(rows).collect()]


def scan(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in every whole text: id_col and notices, in order.

    A notice has family, start and end (characters of its lines), score and template_share.
    A NULL or empty text has none. Repeated rows stay; other columns of docs are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def notices(text: str, m: LicenseModel) -> list[dict]:
        out, start, lines, limits = [], 0, [], []
        for line in [*text.split("\n"), ""]:
            if words := words_of(line):
                lines.append(words)
                limits.append((start, start + len(line)))
            elif lines:
                for first, last, family, score, share in paragraph_notices(lines, m):
                    out.append({"family": family, "start": limits[first][0], "end": limits[last][1], "score": score, "template_share": share})
                lines, limits = [], []
            start += len(line) + 1
        return out

    kind = pa.list_(pa.struct([("family", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64()), ("template_share", pa.float64())]))

    def start():
        m = shared.value
        return lambda batch: {"id": batch.column("id"), "notices": pa.array([notices(t.as_py(), m) for t in batch.column("text")], kind)}

    schema = f"id {dict(rows.dtypes)['id']}, notices array<struct<family:string,start:long,end:long,score:double,template_share:double>>"
    return map_batches(rows, start, schema).withColumnRenamed("id", id_col)
