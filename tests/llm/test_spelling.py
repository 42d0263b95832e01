"""Spelling variants against a comparison of all pairs."""

import random
import re

import pytest

from riskloom.llm import spelling


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1:] == shorter for i in range(len(longer)))


def variants_of_all_pairs(counts, ratio):
    forms, wanted = {}, {}
    for word, n in counts.items():
        near = [other for other in counts if one_edit_apart(word, other)]
        best = min(near, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best is not None and counts[best] >= ratio * n else None
        wanted[word] = (n, len(near), forms[word], counts.get(forms[word]))
    for word, found in wanted.items():
        root = word
        while forms[root]:
            root = forms[root]
        wanted[word] = (*found, root)
    return wanted


@pytest.mark.parametrize("part", [8192, 5])
def test_variants_equal_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(spelling, "PART", part)
    monkeypatch.setattr(spelling, "BLOCK", 4)
    source = random.Random(3)
    words = {"", "a", "b", "ab", "aab", "aaab", "ba", "strasse", "straße", "strass", "\U0001F600bc", "\U0001F600b", "z" * 300, "z" * 299}
    words |= {"".join(source.choices("abc", k=source.randint(3, 9))) for _ in range(250)}
    counts = {word: source.choice([1, 2, 3, 20, 35, 400, 5000]) for word in sorted(words)}
    table = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long").repartition(3)
    got = {row.word: (row.n, row.n_near, row.form, row.form_n, row.root) for row in spelling.spelling_variants(table, 5).collect()}
    assert got == variants_of_all_pairs(counts, 5)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    texts = [None, "", "Letters letters' LETTERS", "x-élévation2élévation", "short words only", "Éclairs éclairs éclairs", "l" * 4000, "l" * 4000]
    got = {row.word: row.n for row in spelling.count_words(spark.createDataFrame([(text,) for text in texts], "text string")).collect()}
    runs = [re.sub("[A-Z]", lambda c: c[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    assert got == {run: runs.count(run) for run in runs if len(run) >= 7 and runs.count(run) > 1}
