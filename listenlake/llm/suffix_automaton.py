"""A word-level suffix automaton for finding repeated word sequences in a set of passages."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class SuffixAutomaton(NamedTuple):
    """Each state's transitions, suffix link, maximum length, and whether it occurs repeatedly."""

    moves: list[dict[Hashable, int]]
    links: list[int]
    lengths: list[int]
    repeated: bytearray

    @classmethod
    def compile(
        cls, passages: Iterable[tuple[Sequence[bytes], int]]
    ) -> "SuffixAutomaton":
        """Build the automaton in linear time from a (words, count) pair per distinct passage."""
        transitions, links, lengths = [{}], [-1], [0]
        duplicate_states, last = [], 0
        for separator, (words, count) in enumerate(passages):
            for word in (*words, separator):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                if count > 1:
                    duplicate_states.append(last)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = links[state]
                if state < 0:
                    continue
                links[last] = target = transitions[state][word]
                if lengths[target] > lengths[state] + 1:
                    clone = len(transitions)
                    transitions.append(transitions[target].copy())
                    links.append(links[target])
                    lengths.append(lengths[state] + 1)
                    links[target] = links[last] = clone
                    while state >= 0 and transitions[state][word] == target:
                        transitions[state][word] = clone
                        state = links[state]

        # A suffix link's target has all its source's end positions and at least one more.
        repeated = bytearray(len(transitions))
        for state in (*links[1:], *duplicate_states):
            repeated[state] = True
        return cls(transitions, links, lengths, repeated)

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """Yield the length of the longest sequence ending at each word that occurs at least twice."""
        transitions, links, lengths, repeated = self
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            yield (
                match_length if repeated[state] or not state else lengths[links[state]]
            )

    def repeated_spans(
        self, words: Iterable[bytes], min_words: int
    ) -> list[tuple[int, int]]:
        """Return the maximal half-open spans covered by repeats of at least ``min_words`` words."""
        starts, ends = [], []
        for end, match_length in enumerate(self.matching_statistics(words), 1):
            if match_length < min_words:
                continue
            if ends and ends[-1] >= end - match_length:
                ends[-1] = end
            else:
                starts.append(end - match_length)
                ends.append(end)
        return list(zip(starts, ends, strict=True))
