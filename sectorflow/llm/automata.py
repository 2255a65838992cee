"""A minimal acyclic DFA over sets of strings, and a one-edit self-join by composition with an edit transducer.

The acceptor is minimised in order of node height (Revuz, "Minimisation of acyclic deterministic automata in linear
time", 1992). Each arc stores the number of strings it skips, so the sum along a path is the index of that string within
its set. All steps are vectorized over whole layers of states.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from sectorflow.functions.workers import register_pickle_by_value
from sectorflow.llm.batches import to_binary_array, lengths_to_offsets, concat_ranges

register_pickle_by_value(__name__)

# A label is a code point plus 1. Every string ends with the label END, which leads to the only final state.
END = FINAL = 0
_LABEL_BITS = 21
UNEDITED, EDITED = 0, 1


class _Trie:
    """One trie per set. The roots are numbered first, and arc ``k`` leads to node ``roots + k``."""

    def __init__(self, set_ids: np.ndarray, strings: list[str]):
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<i4")
        symbols = np.insert(code_points + 1, np.cumsum(lengths), END)
        starts = lengths_to_offsets(lengths + 1)
        self.roots = num_nodes = set_ids[-1] + 1
        first_strings = [np.searchsorted(set_ids, np.arange(num_nodes))]
        sources = []
        labels = []
        heights = [np.maximum.reduceat(lengths, first_strings[0]) + 1]
        active, nodes = np.arange(len(strings)), set_ids
        for depth in range(lengths.max() + 1):
            label = symbols[starts[active] + depth]
            is_new_arc = np.diff(nodes << _LABEL_BITS | label, prepend=-1) != 0
            new_arcs = np.flatnonzero(is_new_arc)
            sources.append(nodes[new_arcs])
            labels.append(label[new_arcs])
            first_strings.append(active[new_arcs])
            heights.append(np.maximum.reduceat(lengths[active], new_arcs) - depth)
            active = active[label != END]
            nodes = (num_nodes + np.cumsum(is_new_arc) - 1)[label != END]
            num_nodes += len(new_arcs)
        sources, self.labels, self.firsts, self.heights = map(
            np.concatenate, (sources, labels, first_strings, heights)
        )
        self.edges = np.searchsorted(sources, np.arange(num_nodes + 1))
        self.skipped = self.firsts[self.roots :] - self.firsts[sources]

    def arcs_of(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        degrees = self.edges[nodes + 1] - self.edges[nodes]
        return concat_ranges(self.edges[nodes], degrees), degrees

    def equivalent_nodes(self) -> np.ndarray:
        """Return each node's equivalence class. Equivalent nodes have the same labels leading to the same classes."""
        states = np.full(len(self.heights), FINAL)
        num_states = 1
        by_height = np.argsort(self.heights, kind="stable")
        for start, end in pairwise(np.cumsum(np.bincount(self.heights))):
            arcs, degrees = self.arcs_of(by_height[start:end])
            signatures = to_binary_array(
                states[self.roots + arcs] << _LABEL_BITS | self.labels[arcs],
                lengths_to_offsets(degrees),
            )
            classes = signatures.dictionary_encode()
            states[by_height[start:end]] = num_states + classes.indices.to_numpy()
            num_states += len(classes.dictionary)
        return states


class Acceptor:
    """A minimal deterministic acceptor with one ``initial`` state per set of strings.

    ``set_ids`` gives the set of each string, numbered consecutively from 0. There must be at least one string, and the
    strings of each set must be sorted and distinct. Arcs are sorted by state and label, and are followed by one epsilon
    self-loop per state.
    """

    def __init__(self, set_ids: np.ndarray, strings: list[str]):
        trie = _Trie(set_ids, strings)
        node_to_state = trie.equivalent_nodes()
        states, nodes = np.unique(node_to_state, return_index=True)
        arcs, degrees = trie.arcs_of(nodes)
        self.size = len(states)
        self.edges = lengths_to_offsets(degrees)
        self.labels = trie.labels[arcs]
        self.initial = node_to_state[: trie.roots]
        self.first_strings = trie.firsts[: trie.roots]
        self.targets = np.append(node_to_state[trie.roots + arcs], states)
        self.skipped = np.append(trie.skipped[arcs], np.zeros_like(states))
        self._keys = np.repeat(states, degrees) << _LABEL_BITS | self.labels

    def after(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the offset at which each state's arcs with a label greater than the given one start."""
        return np.searchsorted(self._keys, (states << _LABEL_BITS) + labels, "right")


# For each state and input label, an edit operation returns the [start, end) range of the arcs that accept its output.
EditOperation = Callable[
    [Acceptor, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def _copy_arcs(
    acceptor: Acceptor, states: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return acceptor.after(states, labels - 1), acceptor.after(states, labels)


def _substitution_arcs(
    acceptor: Acceptor, states: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    start = acceptor.after(states, labels)
    return start, np.where(labels == END, start, acceptor.edges[states + 1])


def _deletion_arcs(
    acceptor: Acceptor, states: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    self_loops = len(acceptor.labels) + states
    return self_loops, self_loops + (labels != END)


# Transitions as (source state, operation, target state). Only deletions and substitutions by a greater character are
# needed: insertions and the remaining substitutions produce the same pairs in reverse order.
ONE_EDIT_TRANSDUCER: tuple[tuple[int, EditOperation, int], ...] = (
    (UNEDITED, _copy_arcs, UNEDITED),
    (UNEDITED, _substitution_arcs, EDITED),
    (UNEDITED, _deletion_arcs, EDITED),
    (EDITED, _copy_arcs, EDITED),
)


@dataclass(frozen=True)
class _Layer:
    """The composed arcs for one input position, sorted by target. State ids are local to their layer."""

    edges: np.ndarray
    sources: np.ndarray
    skipped: np.ndarray
    accepting: np.ndarray


def _compose(acceptor: Acceptor) -> list[_Layer]:
    """Compose acceptor, transducer and acceptor, building only the reachable state triples."""
    layers = []
    shape = (acceptor.size, 2, acceptor.size)
    in_states = acceptor.initial
    edit_states = np.full(len(acceptor.initial), UNEDITED)
    out_states = acceptor.initial
    while len(in_states):
        degrees = acceptor.edges[in_states + 1] - acceptor.edges[in_states]
        origins = np.repeat(np.arange(len(in_states)), degrees)
        arcs = concat_ranges(acceptor.edges[in_states], degrees)
        transitions = []
        for from_state, operation, to_state in ONE_EDIT_TRANSDUCER:
            eligible = np.flatnonzero(edit_states[origins] == from_state)
            start, end = operation(
                acceptor, out_states[origins[eligible]], acceptor.labels[arcs[eligible]]
            )
            matched = np.repeat(eligible, end - start)
            transitions.append(
                (
                    origins[matched],
                    arcs[matched],
                    np.full(len(matched), to_state),
                    concat_ranges(start, end - start),
                )
            )
        sources, in_arcs, next_edit_states, out_arcs = map(
            np.concatenate, zip(*transitions)
        )
        targets = np.ravel_multi_index(
            (acceptor.targets[in_arcs], next_edit_states, acceptor.targets[out_arcs]),
            shape,
        )
        order = np.argsort(targets)
        offsets = np.flatnonzero(np.diff(targets[order], prepend=-1, append=-2))
        states = targets[order[offsets[:-1]]]
        accepting = np.flatnonzero(
            states == np.ravel_multi_index((FINAL, EDITED, FINAL), shape)
        )
        skipped = acceptor.skipped[
            np.stack([in_arcs[order], out_arcs[order]], axis=1)
        ].astype(np.int32)
        layers.append(_Layer(offsets, sources[order], skipped, accepting))
        in_states, edit_states, out_states = np.unravel_index(states, shape)
    return layers


def find_one_edit_pairs(acceptor: Acceptor) -> np.ndarray:
    """Return the distinct index pairs of strings in the same set that are at edit distance 1, one pair per row.

    Paths are traversed backwards from the accepting state. Every state is reachable, so there are no dead ends.
    """
    states = np.zeros(0, np.int64)
    pairs = np.zeros((0, 2), np.int64)
    for layer in reversed(_compose(acceptor)):
        states = np.append(states, layer.accepting)
        pairs = np.pad(pairs, ((0, len(layer.accepting)), (0, 0)))
        degrees = layer.edges[states + 1] - layer.edges[states]
        arcs = concat_ranges(layer.edges[states], degrees)
        states = layer.sources[arcs]
        pairs = np.repeat(pairs, degrees, axis=0) + layer.skipped[arcs]
    # Deduplicate, because deleting either of two repeated characters produces the same pair.
    return np.unique(pairs + acceptor.first_strings[states, None], axis=0)
