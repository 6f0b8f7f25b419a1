"""Word-level suffix automaton (Blumer et al., 1985), pruned to repeated sequences."""

from collections.abc import Hashable, Iterable, Sequence

# Parallel lists indexed by state: transitions by word, suffix link, and longest string length.
Automaton = tuple[list[dict[Hashable, int]], list[int], list[int]]


def build_repeat_automaton(
    passages: Iterable[tuple[Sequence[Hashable], int]],
) -> Automaton:
    """Build an automaton accepting sequences seen at least twice in ``(words, copies)`` passages."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    counts = [0]

    def get_or_clone_target(state: int, word: Hashable) -> int:
        """Return the state whose longest string is ``state``'s plus ``word``, cloning if needed."""
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        counts.append(0)
        suffix_links[target] = clone
        while state >= 0 and transitions[state][word] == target:
            transitions[state][word] = clone
            state = suffix_links[state]
        return clone

    for words, copies in passages:
        last = 0
        for word in words:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                counts[last] += copies
                continue
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            counts.append(copies)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = suffix_links[state]
            if state >= 0:
                suffix_links[last] = get_or_clone_target(state, word)

    # Propagate counts along suffix links: each occurrence of a string also counts for its suffixes.
    for state in sorted(
        range(1, len(transitions)), key=lengths.__getitem__, reverse=True
    ):
        counts[suffix_links[state]] += counts[state]
    kept_states = [
        state for state, count in enumerate(counts) if count > 1 or not state
    ]
    new_ids = dict(zip(kept_states, range(len(kept_states)))) | {-1: -1}
    return (
        [
            {
                word: new_ids[dst]
                for word, dst in transitions[src].items()
                if dst in new_ids
            }
            for src in kept_states
        ],
        [new_ids[suffix_links[state]] for state in kept_states],
        [lengths[state] for state in kept_states],
    )


def compute_matching_statistics(
    automaton: Automaton, words: Iterable[Hashable]
) -> list[int]:
    """Return the length of the longest accepted sequence ending at each word."""
    transitions, suffix_links, lengths = automaton
    match_lengths, state, match_length = [], 0, 0
    for word in words:
        while state and word not in transitions[state]:
            state = suffix_links[state]
            match_length = lengths[state]
        state = transitions[state].get(word, 0)
        match_length = match_length + 1 if state else 0
        match_lengths.append(match_length)
    return match_lengths


def find_maximal_spans(
    automaton: Automaton, words: Iterable[Hashable], min_length: int
) -> list[tuple[int, int]]:
    """Return ``(start, end)`` for each maximal match of at least ``min_length`` words."""
    match_lengths = compute_matching_statistics(automaton, words)
    return [
        (end - length, end)
        for end, (length, next_length) in enumerate(
            zip(match_lengths, [*match_lengths[1:], 0]), 1
        )
        if min_length <= length and next_length <= length
    ]
