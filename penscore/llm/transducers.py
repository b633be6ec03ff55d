"""Counts of phrases as weighted acyclic automata.

An automaton holds phrases of up to a fixed number of words. Every phrase is a path
of that many steps, one for each word, then steps with label 0. The last step carries
the phrase's count, all others lead to a state of the next level. States with equal
steps are stored once, so rare phrases that end alike share their ends.

Phrases arrive sorted. The automaton grows from their last words to their first: all
phrases with the same beginning form a state, which is looked up among those known.
"""

from __future__ import annotations

import pickle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


class Automaton(NamedTuple):
    """For each level: where the steps of every state begin, their labels, and counts or next states.

    Label k > 0 stands for ``words[k - 1]``.
    """

    words: pa.Array
    begins: list[np.ndarray]
    labels: list[np.ndarray]
    values: list[np.ndarray]


def _positions(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... for each pair of a begin and a length."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + length, length)


def _register(begin: np.ndarray, length: np.ndarray, label: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the groups of steps so that equal ones share a number; also one group for each number."""
    step = label.astype(np.uint64) * MIX[0] + value.astype(np.uint64) * MIX[1]
    sums = []
    for factor in MIX[2:]:
        mixed = (step ^ (step >> np.uint64(31))) * factor
        sums.append(np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), begin))
    order = np.argsort(sums[0])
    new = np.ones(len(order), bool)
    new[1:] = False
    for key in (*sums, length):
        new[1:] |= key[order][1:] != key[order][:-1]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return number, order[new]


def build(words: pa.Array, phrases: np.ndarray, counts: np.ndarray) -> Automaton:
    """The automaton of sorted, distinct ``phrases``, a row of labels each."""
    begins, labels, values = [], [], []
    value = counts
    for level in reversed(range(phrases.shape[1])):
        new = np.ones(len(phrases), bool)
        new[1:] = (phrases[1:, :level] != phrases[:-1, :level]).any(axis=1)
        begin = np.flatnonzero(new)
        length = np.diff(np.append(begin, len(phrases)))
        number, known = _register(begin, length, phrases[:, level], value)
        steps = _positions(begin[known], length[known])
        begins.append(np.concatenate([[0], np.cumsum(length[known])]))
        labels.append(phrases[steps, level])
        values.append(value[steps])
        phrases, value = phrases[begin], number
    return Automaton(words, begins[::-1], labels[::-1], values[::-1])


def phrases(automaton: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """All phrases, sorted, and their counts."""
    state = np.zeros(1, np.int64)
    columns: list[np.ndarray] = []
    for begin, label, value in zip(automaton.begins, automaton.labels, automaton.values):
        length = begin[state + 1] - begin[state]
        steps = _positions(begin[state], length)
        columns = [np.repeat(column, length) for column in columns]
        columns.append(label[steps])
        state = value[steps]
    return np.stack(columns, axis=1), state


def sorted_sums(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted, distinct rows and the sum of each row's counts."""
    width = int(rows.max(initial=0)) + 1
    if width ** rows.shape[1] < 1 << 63:
        key = rows[:, 0].astype(np.int64)
        for column in rows.T[1:]:
            key = key * width + column
        order = np.argsort(key, kind="stable")
    else:
        order = np.lexsort(rows.T[::-1])
    rows, counts = rows[order], counts[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    begin = np.flatnonzero(new)
    return rows[begin], np.add.reduceat(counts, begin)


def relabel(words: pa.Array, rows: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Keep only the words that occur in ``rows``, in the same order."""
    used = np.zeros(len(words) + 1, np.int32)
    used[rows.ravel()] = 1
    used[0] = 0
    kept = np.flatnonzero(used) - 1
    return words.take(pa.array(kept)), (np.cumsum(used, dtype=np.int32) * used)[rows]


def union(automata: list[Automaton]) -> Automaton:
    """All phrases of the automata, with their counts added up."""
    encoded = pa.concat_arrays([a.words for a in automata]).dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(1, len(order) + 1)
    label = rank[encoded.indices.to_numpy()]
    rows, counts, first = [], [], 0
    for automaton in automata:
        mine = np.append(np.int32(0), label[first : first + len(automaton.words)])
        first += len(automaton.words)
        found, count = phrases(automaton)
        rows.append(mine[found])
        counts.append(count)
    return build(encoded.dictionary.take(pa.array(order)), *sorted_sums(np.concatenate(rows), np.concatenate(counts)))


def compose(asked: Automaton, counted: Automaton) -> tuple[np.ndarray, np.ndarray]:
    """Walk both automata together: the values of ``asked`` and ``counted`` for every phrase in both."""
    same = pc.index_in(asked.words, value_set=counted.words).fill_null(-1).to_numpy()
    mine = np.concatenate([[0], np.where(same < 0, -1, same + 1)])
    one = other = np.zeros(1, np.int64)
    width = len(counted.words) + 1
    for level in range(len(asked.begins)):
        begin = asked.begins[level]
        length = begin[one + 1] - begin[one]
        steps = _positions(begin[one], length)
        label = mine[asked.labels[level][steps]]
        states = np.repeat(np.arange(len(counted.begins[level]) - 1), np.diff(counted.begins[level]))
        keys = states * width + counted.labels[level]
        wanted = np.repeat(other, length) * width + label
        place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        met = (keys[place] == wanted) & (label >= 0)
        one, other = asked.values[level][steps][met], counted.values[level][place[met]]
    return one, other


def dump(automaton: Automaton) -> bytes:
    words = pa.ListArray.from_arrays(pa.array([0, len(automaton.words)], pa.int32()), automaton.words)
    arrays = [[a.astype(np.min_scalar_type(a.max(initial=0))) for a in level] for level in automaton[1:]]
    return pickle.dumps((pc.binary_join(words, b" ")[0].as_py(), arrays), protocol=5)


def load(stored: bytes) -> Automaton:
    """An automaton written by ``dump``; its words hold no blanks."""
    words, arrays = pickle.loads(stored)
    split = pc.split_pattern(pa.array([words], pa.binary()), " ").flatten() if words else pa.array([], pa.binary())
    return Automaton(split, *[[a.astype(np.int64) for a in level] for level in arrays])
