"""Measurements against plain counting, and policies over stored failure bits."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from dayloom.llm import quality as Q


def brute_repeats(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("a b c".split()), max_size=40))
def test_words_in_repeated_windows(words):
    assert Q.repeated_window_words(words) == brute_repeats(words)


def test_measurements_of_odd_texts():
    # Words, characters in words, symbols, repeated lines, words in repeated windows, lines.
    assert Q.measure("") == (0, 0, 0, 0, 0, 0)
    assert Q.measure(" \t\n\x0b ") == (0, 0, 0, 0, 0, 0)
    assert Q.measure("a b\na b\n\n\na  b") == (6, 6, 0, 1, 0, 3)
    assert Q.measure("x\x1cy z #1 <b>") == (4, 9, 3, 0, 0, 1)


def test_ledger_policies_and_ablation(documents):
    good = "these are plain words that nobody would ever want to lose from a corpus"
    rows = [(1, good), (1, good), (2, None), (3, ""), (None, good), (4, "spam " * 50), (5, good + " # $ % &"), (6, "few words")]
    ledger = Q.rule_ledger(documents(rows)).cache()
    got = {(r.doc_id, r.failed_bits) for r in ledger.collect()}
    assert ledger.count() == len(rows)
    assert got == {(1, 0), (None, 0), (2, 1), (3, 1), (4, 2), (5, 16), (6, 1)}
    assert ledger.where(Q.passes(Q.BASE)).count() == 4
    assert ledger.where(Q.passes(Q.STANDARD)).count() == 3
    effect = {r.rule: (r.n_failed, r.n_only) for r in Q.ablate(ledger, Q.STANDARD).collect()}
    for rule in Q.RULES:
        less = Q.Policy("test", tuple(r for r in Q.STANDARD.rules if r != rule.name))
        assert effect[rule.name][1] == ledger.where(Q.passes(less)).count() - 3
    assert effect["few_words"] == (3, 3)
    assert Q.rule_ledger(documents([])).count() == 0


def test_words_are_split_at_ascii_blanks_only():
    assert Q.WORD.findall("a b c\x1fd") == re.split(" ", "a b c\x1fd")
