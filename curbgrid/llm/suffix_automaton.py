"""Cross-parse texts against a sample: split them into the longest phrases that the sample contains."""

import numpy as np

# Pads short blocks. This byte never occurs in valid UTF-8 and never ends a phrase.
PADDING = 0xFF


class CrossParser:
    """Suffix automaton of a sample, with failure transitions that start the next phrase.

    The automaton accepts exactly the sample's substrings, so traversing from the root until a byte has
    no transition finds the longest match. A single transition table allows vectorised parsing of
    many blocks at once.
    """

    def __init__(self, sample: bytes) -> None:
        alphabet = sorted(set(sample) - {PADDING})
        unknown_column = len(alphabet)
        padding_column = len(alphabet) + 1
        self.columns = np.full(256, unknown_column, np.int32)
        self.columns[alphabet] = np.arange(unknown_column)
        self.columns[PADDING] = padding_column

        states = _build_suffix_automaton(
            self.columns[np.frombuffer(sample, np.uint8)].tolist()
        )
        targets = np.zeros((len(states), padding_column + 1), np.int32)
        for state, transitions in enumerate(states):
            for column, target in transitions.items():
                targets[state, column] = target
        # Each entry packs the next state's table offset with a low bit marking the start of a phrase.
        is_failure = targets == 0
        np.copyto(targets, targets[0].copy(), where=is_failure)
        is_failure[0], is_failure[:, padding_column] = True, False
        targets *= 2 * targets.shape[1]
        targets += is_failure
        self.table = targets.ravel()

    def phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each row of bytes. A byte absent from the sample counts as one phrase."""
        state, counts = np.zeros((2, len(blocks)), np.int32)
        for current_bytes in np.ascontiguousarray(blocks.T):
            entries = self.table.take(state + self.columns.take(current_bytes))
            counts += entries & 1
            state = entries >> 1
        return counts


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions, using the online construction of Blumer et al. (1985)."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(suffix_links) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
