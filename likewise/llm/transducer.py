"""A lexicon of words and their token ids as a minimal acyclic transducer.

Words that end alike share their last states. Every transition carries the
number of words that sort before those behind it, so the numbers along a word's
path add up to its place in the list of outputs. The automaton is one array of
32-bit integers, in a file that all Python workers of a machine map into memory,
and many words walk through it at once, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_PARTS = ("base", "final", "owner", "target", "skip", "starts", "ids", "classes")


def _states(words: list[bytes]) -> tuple[list[tuple[bool, tuple[tuple[int, int], ...]]], int]:
    """The minimal automaton of ascending distinct words: its states (final, transitions), and the first one."""
    known: dict = {}
    path: list[tuple[list, list[bool]]] = [([], [False])]

    def close(depth: int) -> None:
        """Give every state below ``depth`` the number of an equal one, or a new one."""
        while len(path) > depth + 1:
            moves, final = path.pop()
            number = known.setdefault((final[0], tuple(moves)), len(known))
            path[-1][0][-1] = (path[-1][0][-1][0], number)

    last = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(shared)
        for byte in word[shared:]:
            path[-1][0].append((byte, -1))
            path.append(([], [False]))
        path[-1][1][0] = True
        last = word
    close(0)
    moves, final = path[0]
    first = known.setdefault((final[0], tuple(moves)), len(known))
    return list(known), first


def _places(states: list) -> tuple[np.ndarray, int]:
    """Lay the states' transitions into one table without clashes; returns where each state starts."""
    base = np.zeros(len(states), np.int64)
    size = sum(len(moves) for _, moves in states) + 512
    used = np.zeros(4 * size + (1 << 14), bool)
    branching = [s for s, (_, moves) in enumerate(states) if len(moves) > 1]
    at = 0  # states with fewer transitions fill the gaps from here on; the rest is for those with one
    for s in sorted(branching, key=lambda s: -len(states[s][1])):
        bytes_ = np.array([byte for byte, _ in states[s][1]])
        while not (fits := ~used[at + np.arange(256) + bytes_[:, None]].any(axis=0)).any():
            at += 256
            if at + 1024 > len(used):
                used = np.concatenate([used, np.zeros(len(used), bool)])
        base[s] = at + fits.argmax()
        used[base[s] + bytes_] = True
    # A state with one transition fits anywhere.
    single = np.array([s for s, (_, moves) in enumerate(states) if len(moves) == 1], np.int64)
    free = np.flatnonzero(~used[256:])[: len(single)] + 256
    if len(free) < len(single):
        free = np.concatenate([free, len(used) + np.arange(len(single) - len(free))])
    base[single] = free - np.array([states[s][1][0][0] for s in single], np.int64)
    return base, int(max(base.max(initial=0), 0)) + 256


def compile_lexicon(words: Iterable[bytes], encode, classes: np.ndarray) -> np.ndarray:
    """The array of a lexicon that gives every word the ids ``encode(word)``. ``classes`` is stored with it."""
    words = sorted(set(words))
    states, first = _states(words)
    count = np.zeros(len(states), np.int64)
    for s, (final, moves) in enumerate(states):  # a state's followers have smaller numbers
        count[s] = final + sum(count[t] for _, t in moves)
    base, size = _places(states)
    owner, target, skip = np.full(size, -1, np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
    for s, (final, moves) in enumerate(states):
        before = int(final)
        for byte, t in moves:
            slot = base[s] + byte
            owner[slot], target[slot], skip[slot] = s, t, before
            before += count[t]
    ids = [encode(w) for w in words]
    starts = np.cumsum([0, *map(len, ids)])
    parts = {
        "base": base, "final": np.array([final for final, _ in states]), "owner": owner, "target": target, "skip": skip,
        "starts": starts, "ids": np.array([i for word in ids for i in word]), "classes": classes,
    }
    sizes = [len(parts[name]) for name in _PARTS]
    return np.concatenate([[first, max(map(len, words), default=0)], sizes, *[parts[name] for name in _PARTS]]).astype("<i4")


class Lexicon:
    """Looks words up in the array of :func:`compile_lexicon`, in memory or mapped from a file."""

    def __init__(self, array: np.ndarray) -> None:
        self.first, self.longest = int(array[0]), int(array[1])
        at = 2 + len(_PARTS)
        for name, size in zip(_PARTS, array[2:at].tolist(), strict=True):
            setattr(self, name, array[at : at + size])
            at += size

    @classmethod
    def open(cls, path: str) -> Lexicon:
        return cls(np.memmap(path, "<i4", "r"))

    def find(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The place of each word (a stretch of the bytes ``data``) among the outputs, or -1 if it is not listed."""
        place = np.full(len(start), -1, np.int64)
        order = np.argsort(-length.clip(max=self.longest + 1), kind="stable")
        order = order[np.searchsorted(-length[order].clip(max=self.longest + 1), -self.longest) :]
        at, left = start[order], length[order]
        state, total = np.full(len(order), self.first, np.int64), np.zeros(len(order), np.int64)
        running = len(order)
        for step in range(self.longest + 1):
            longer = int(np.searchsorted(-left[:running], -step, "left"))  # the words that go on are a prefix
            ended = slice(longer, running)
            alive = state[ended] >= 0
            alive[alive] = self.final[state[ended][alive]] == 1
            place[order[ended][alive]] = total[ended][alive]
            running = longer
            if not running:
                break
            now = state[:running]
            slot = self.base[now] + data[at[:running] + step]
            going = (now >= 0) & (self.owner[slot] == now)
            total[:running] += self.skip[slot]
            state[:running] = np.where(going, self.target[slot], -1)
        return place
