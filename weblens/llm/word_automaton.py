"""A minimal acyclic transducer from words to token ids.

Words are compiled in sorted order into an automaton whose equal suffixes are
shared; each arc carries the ids that are certain once it has been taken.  The
compiled form is a few flat arrays in one file, which tasks map into memory,
so that all Python workers of a machine share one copy.
"""

from __future__ import annotations

import mmap
import os
from collections.abc import Iterable

import numpy as np

_NO_IDS: tuple[int, ...] = ()


class _State:
    __slots__ = ("arcs", "final", "number")

    def __init__(self):
        self.arcs: dict[int, list] = {}  # byte -> [target, ids]
        self.final: tuple[int, ...] | None = None
        self.number = -1

    def key(self) -> tuple:
        return self.final, tuple((label, id(arc[0]), arc[1]) for label, arc in self.arcs.items())


def _common(a: tuple[int, ...], b: tuple[int, ...]) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def compile_words(words: Iterable[tuple[bytes, tuple[int, ...]]]) -> bytes:
    """The file form of the automaton for ``(word, ids)`` pairs; a repeated word counts once."""
    register: dict[tuple, _State] = {}
    path, last = [_State()], b""

    def freeze(down_to: int) -> None:
        """Replace the states below depth ``down_to`` on the last word's path by equal ones, if there are any."""
        while len(path) > down_to + 1:
            state = path.pop()
            path[-1].arcs[last[len(path) - 1]][0] = register.setdefault(state.key(), state)

    for word, ids in sorted(dict(words).items()):
        shared = len(os.path.commonprefix([word, last]))
        freeze(shared)
        for depth in range(shared):  # keep on each shared arc only what both words give; push the rest on
            arc = path[depth].arcs[word[depth]]
            same = _common(arc[1], ids)
            rest, arc[1], ids = arc[1][same:], arc[1][:same], ids[same:]
            if rest:
                below = path[depth + 1]
                for after in below.arcs.values():
                    after[1] = rest + after[1]
                if below.final is not None:
                    below.final = rest + below.final
        for label in word[shared:]:
            path.append(_State())
            path[-2].arcs[label] = [path[-1], ids]
            ids = _NO_IDS
        path[-1].final = ids
        last = word
    freeze(0)
    return _flatten(path[0])


def _flatten(root: _State) -> bytes:
    order, waiting = [root], [root]
    root.number = 0
    while waiting:
        for target, _ in waiting.pop().arcs.values():
            if target.number < 0:
                target.number = len(order)
                order.append(target)
                waiting.append(target)
    pool: list[int] = [0]
    places: dict[tuple[int, ...], int] = {_NO_IDS: 0}

    def place(ids: tuple[int, ...]) -> int:
        if ids not in places:
            places[ids] = len(pool)
            pool.extend((len(ids), *ids))
        return places[ids]

    first, final, labels, targets, outputs = [0], [], [], [], []
    for state in order:
        final.append(-1 if state.final is None else place(state.final))
        for label, (target, ids) in state.arcs.items():
            labels.append(label)
            targets.append(target.number)
            outputs.append(place(ids))
        first.append(len(labels))
    parts = [np.array(x, dtype="<i4") for x in (first, final, targets, outputs, pool)]
    return np.array([len(x) for x in parts], dtype="<i4").tobytes() + b"".join(x.tobytes() for x in parts) + bytes(labels)


class WordAutomaton:
    """Looks words up in a compiled file, mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.file = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        sizes = np.frombuffer(self.file, "<i4", 5).tolist()
        data, parts, at = memoryview(self.file)[: 4 * (5 + sum(sizes))].cast("i"), [], 5
        for size in sizes:
            parts.append(data[at : at + size])
            at += size
        self.first, self.final, self.targets, self.outputs, self.pool = parts
        self.labels = 4 * at  # where the arcs' labels begin in the file, one byte each

    def get(self, word: bytes) -> tuple[int, ...] | None:
        """The word's ids, or None if it isn't in the lexicon."""
        state, places, labels = 0, [], self.labels
        for k in range(len(word)):
            arc = self.file.find(word[k : k + 1], labels + self.first[state], labels + self.first[state + 1]) - labels
            if arc < 0:
                return None
            if self.outputs[arc]:
                places.append(self.outputs[arc])
            state = self.targets[arc]
        if self.final[state] < 0:
            return None
        places.append(self.final[state])
        return tuple(i for p in places for i in self.pool[p + 1 : p + 1 + self.pool[p]])
