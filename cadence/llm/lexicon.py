"""A word lexicon as a minimal acyclic transducer in one memory-mappable file.

The automaton shares prefixes and suffixes among its words.  Each arc carries a number, and the numbers along
a word's path add up to the word's rank, which addresses the word's output ids.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence

import numpy as np


def write_lexicon(path: str, entries: Mapping[bytes, Sequence[int]]) -> None:
    """Compile words and their output ids into one .npy file."""
    words = sorted(entries)
    known: dict[tuple, int] = {}  # (is a word's end, arcs) of each finished state -> its number
    sizes: list[int] = []  # words that can be completed from each state

    def finish(state: list) -> int:
        """The number of the one state that has this ending and these arcs."""
        key = (state[0], tuple(state[1]))
        if key not in known:
            known[key] = len(sizes)
            sizes.append(state[0] + sum(sizes[target] for _, target in key[1]))
        return known[key]

    path_states: list[list] = [[False, []]]  # of the latest word: [is a word's end, finished arcs]
    latest = b""

    def shorten(length: int) -> None:
        while len(path_states) > length + 1:
            target = finish(path_states.pop())
            path_states[-1][1].append((latest[len(path_states) - 1], target))

    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(latest, word)) if a != b), min(len(latest), len(word)))
        shorten(common)
        path_states += [[False, []] for _ in word[common:]]
        path_states[-1][0] = True
        latest = word
    shorten(0)
    root = finish(path_states[0])

    arcs, targets, skips, final = [], [], [], []
    for state, (is_end, state_arcs) in enumerate(known):  # in order of their numbers
        final.append(int(is_end))
        skip = int(is_end)
        for label, target in state_arcs:
            arcs.append(state << 8 | label)
            targets.append(target)
            skips.append(skip)
            skip += sizes[target]
    outputs = [entries[w] for w in words]
    starts = np.cumsum([0, *map(len, outputs)])
    parts = [arcs, targets, skips, final, starts, [i for ids in outputs for i in ids], [root]]
    np.save(path, np.concatenate([np.cumsum([len(parts) + 1, *map(len, parts)]), *parts]).astype(np.int64))


class Lexicon:
    """Reads a compiled lexicon through a memory map, which all processes of a machine share."""

    def __init__(self, path: str):
        data = np.load(path, mmap_mode="r")
        edges = data[: data[0]]
        self.arcs, self.targets, self.skips, self.final, self.starts, self.ids, root = (data[a:b] for a, b in zip(edges, edges[1:]))
        self.root = root[0]

    def find(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Ranks of many words at once, -1 for those that aren't in the lexicon.

        `letters` has a row of bytes for each word, filled up to the longest.  All words take a step at a time.
        """
        rank = np.full(len(lengths), -1)
        going = np.arange(len(lengths))
        state, passed = np.full(len(lengths), self.root), np.zeros(len(lengths), np.int64)
        for step in range(letters.shape[1] + 1):
            ends = lengths[going] == step
            here = going[ends]
            rank[here] = np.where(self.final[state[ends]] == 1, passed[ends], -1)
            going, state, passed = going[~ends], state[~ends], passed[~ends]
            if not len(going) or not len(self.arcs):
                break
            wanted = state << 8 | letters[going, step]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            found = self.arcs[arc] == wanted
            going, arc, passed = going[found], arc[found], passed[found]
            state, passed = self.targets[arc], passed + self.skips[arc]
        return rank

    def output(self, rank: int) -> np.ndarray:
        """The ids of the word with this rank."""
        return self.ids[self.starts[rank] : self.starts[rank + 1]]
