"""Periodic runs against a direct search for equal words at every distance."""

import random

import pytest

from riskloom.llm import repetition


def runs_by_distance(words, min_length):
    """Every run, found by trying each period from the smallest on."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                shorter = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
                if length >= 2 * period and not shorter:
                    found.append((start, length, period))
                start = None
    return sorted((run for run in found if run[1] >= min_length), key=lambda run: (run[0], run[2]))


def random_words(seed):
    source = random.Random(seed)
    words = [source.choice("abcdefg"[:source.choice([1, 2, 3, 7])]) for _ in range(source.randint(0, 50))]
    if len(words) > 9 and seed % 2:
        start, period = source.randrange(len(words)), source.randint(1, 12)
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(start + period if start + period < len(words) else len(words))] * 2
    return words


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_equal_a_direct_search(min_length):
    for seed in range(400):
        words = random_words(seed)
        assert repetition.find_runs(words, min_length) == runs_by_distance(words, min_length), words


def test_runs_of_a_table(spark):
    """Odd rows too: null, empty, only spaces, case, repeated ids, other white space and a long text."""
    texts = [None, "", " \t\n", "a " * 11, "a " * 12, "A a " * 6, "x\x0by\n" * 9, "x y " * 3,
             " ".join(f"w{i % 4000}" for i in range(11000)), *(" ".join(random_words(seed)) for seed in range(200))]
    docs = spark.createDataFrame([(i // 2, text, i) for i, text in enumerate(texts)], "doc_id long, text string, id long")
    got = sorted((row.doc_id, [tuple(run) for run in row.runs], row.collapsed) for row in repetition.periodic_runs(docs).collect())
    wanted = []
    for i, text in enumerate(texts):
        words = [word.decode() for word in (text or "").encode().split()]
        runs = [(0, 11000, 4000)] if len(words) == 11000 else runs_by_distance(words, 12)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        wanted.append((i // 2, runs, " ".join(word for at, word in enumerate(words) if at not in dropped)))
    assert got == sorted(wanted)
    assert repetition.periodic_runs(docs.limit(0)).count() == 0
