"""Find words that repeat periodically in a text, such as a phrase copied many times in a row.

A run is a stretch of words in which words ``period`` places apart are equal, at least two periods long and
not extensible.  A suffix automaton of the words gives, as its tree of links, how much any two ends of the text
have in common.  Word by word, the path from the end reached to the root is accessed as in a link-cut tree: it
takes the colour of this end, and each segment that it recolours tells where what it stands for ended last, and
how long that is.  If the two ends are no further apart than that, the words between them follow twice in a
row; as the common part can't be longer, the run starts where it does.

Only words that can belong to a run go through the automaton: a run of ``min_length`` words repeats a sequence
of half as many within itself, and numpy finds the stretches that hold such repeats for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.words import mix, text_blocks, word_hashes

_U64 = np.uint64


def suffix_tree(words: list) -> tuple[list[int], list[int], list[int]]:
    """States of the suffix automaton: their longest lengths, their links, and the state of each prefix."""
    length, link, steps, ends = [0], [-1], [{}], []
    last = 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        link.append(0)
        steps.append({})
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            target = steps[at][word]
            if length[target] > length[at] + 1:
                split = len(length)
                length.append(length[at] + 1)
                link.append(link[target])
                steps.append(steps[target].copy())
                link[target] = split
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = split
                    at = link[at]
                target = split
            link[new] = target
        ends.append(new)
        last = new
    return length, link, ends


def path_heads(length: list[int], link: list[int]) -> list[int]:
    """Cut the tree of links into paths, so that few lie between any state and the root; gives each state's top one."""
    order = np.argsort(length, kind="stable").tolist()[1:]
    size, widest, head = [1] * len(length), [0] * len(length), [0] * len(length)
    for state in reversed(order):
        above = link[state]
        size[above] += size[state]
        if size[state] > size[widest[above]] or not widest[above]:
            widest[above] = state
    for state in order:
        head[state] = head[link[state]] if widest[link[state]] == state else state
    return head


def find_runs(words: list, min_length: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of at least ``min_length`` words, by start, then period.

    The period is the smallest one, and a run is at least twice as long.
    """
    length, link, ends = suffix_tree(words)
    head = path_heads(length, link)
    # Segments of each path as (longest length, last end), the one next to the root at the end of the list.
    segments: list[list[tuple[int, int]]] = [[] for _ in length]
    found: dict[tuple[int, int], int] = {}
    for end, state in enumerate(ends):
        below = -1
        while state > 0:
            top, reach = head[state], length[state]
            path = segments[top]
            next_below = path[-1][1] if path else -1
            while path:
                longest, before = path[-1]
                common, period = min(longest, reach), end - before
                if common >= period and before != below:
                    found[end - common - period + 1, period] = end + 1
                if longest <= reach:
                    path.pop()
                if longest >= reach:
                    break
            path.append((reach, end))
            below, state = next_below, link[top]
    return sorted((start, end - start, period) for (start, period), end in found.items() if end - start >= min_length)


def repeating_stretches(hashes: np.ndarray, first: np.ndarray, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of stretches of words outside which no run of ``min_length`` words has any word.

    Text i has the word hashes first[i] to first[i + 1].
    """
    width = -(-min_length // 2)
    starts, ends = first[:-1], first[1:]
    while True:
        fits = ends - starts >= min_length
        starts, ends = starts[fits], ends[fits]
        if not len(starts):
            return starts, ends
        sizes = ends - starts - width + 1
        owner = np.repeat(np.arange(len(starts)), sizes)
        place = np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        keys = mix(owner.astype(_U64))
        for k in range(width):
            keys = mix(keys + hashes[place + k])
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        repeats = np.zeros(len(keys), bool)
        repeats[order[1:][same]] = repeats[order[:-1][same]] = True
        # Join what overlaps or touches, within a stretch.
        place, owner = place[repeats], owner[repeats]
        new = np.ones(len(place), bool)
        new[1:] = (place[1:] > place[:-1] + width) | (owner[1:] != owner[:-1])
        before = ends - starts
        at = np.flatnonzero(new)
        starts, ends = place[at], place[np.append(at[1:], len(place)) - 1] + width if len(at) else place[at]
        if int(np.sum(ends - starts)) == int(np.sum(before)):
            return starts, ends


def periodic_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, runs, collapsed) for each text.

    ``runs`` lists (start, length, period) in words, by start, then period.  ``collapsed`` has the words that are
    left, joined by one space, if each run keeps its first period only.  Words are separated by space and
    \\x09-\\x0D and compared exactly.  A null or empty text has no runs and collapses to an empty one.
    """
    if min_length < 2:
        raise ValueError("a run has two words at least")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                hashes, _, first = word_hashes(data, offsets, cased=True)
                starts, ends = repeating_stretches(hashes, first, min_length)
                owners = np.searchsorted(first, starts, "right") - 1
                bounds = np.searchsorted(owners, np.arange(len(offsets))).tolist()
                runs, sizes, collapsed = [], [], []
                for text in range(len(offsets) - 1):
                    words = data[offsets[text]:offsets[text + 1]].tobytes().split()
                    found, at = [], int(first[text])
                    for i in range(bounds[text], bounds[text + 1]):
                        start, end = int(starts[i]) - at, int(ends[i]) - at
                        found += [(start + s, length, period) for s, length, period in find_runs(words[start:end], min_length)]
                    if found:
                        change = np.zeros(len(words) + 1, np.int64)
                        s, length, period = np.array(found).T
                        np.add.at(change, s + period, 1)
                        np.add.at(change, s + length, -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                    runs += found
                    sizes.append(len(found))
                    collapsed.append(b" ".join(words))
                numbers = np.array(runs, np.int64).reshape(-1, 3)
                items = pa.StructArray.from_arrays([pa.array(c) for c in numbers.T], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), items)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sizes)), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        searched, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string").withColumnRenamed("id", id_col)
