"""Word-level suffix automaton (Blumer et al., 1985) for one shard of reference text."""

from bisect import bisect_left
from collections.abc import Iterable

PieceId = tuple[int, int]


class SuffixAutomaton:
    """Index of every contiguous word sequence in a set of pieces, with the end position of its first occurrence.

    A piece is identified by its document ID and its index within that document. Its text is single-space delimited.
    """

    def __init__(self, pieces: Iterable[tuple[PieceId, str]]):
        self.names, self.offsets, words = [], [0], []
        for piece_id, text in sorted(pieces):
            # End each piece with an empty-string sentinel. No text contains it, so matches cannot span pieces.
            words += [*text.split(" "), ""]
            self.names.append(piece_id)
            self.offsets.append(len(words))
        self.moves = [{}]
        self.link = [-1]
        self.depth = [0]
        self.first_end = [-1]
        self._extend(words)

    def _extend(self, words: list[str]) -> None:
        transitions = self.moves
        suffix_link = self.link
        depth = self.depth
        first_end = self.first_end
        last_state = 0
        for position, word in enumerate(words):
            state, last_state = last_state, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            depth.append(position + 1)
            first_end.append(position)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last_state))
                == last_state
            ):
                state = suffix_link[state]
            if state < 0:
                continue
            if depth[target] == depth[state] + 1:
                suffix_link[last_state] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_link.append(suffix_link[target])
            depth.append(depth[state] + 1)
            first_end.append(first_end[target])
            suffix_link[target] = suffix_link[last_state] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = suffix_link[state]

    def matching_statistics(self, piece_id: PieceId, text: str) -> list[int]:
        """Return, for each word of a piece, the length of the longest sequence ending there that also occurs earlier.

        An earlier occurrence is one in a piece of this shard with a lower ID, or at a lower offset in the same piece.
        """
        transitions = self.moves
        suffix_link = self.link
        depth = self.depth
        first_end = self.first_end
        piece_index = bisect_left(self.names, piece_id)
        limit = self.offsets[piece_index]
        is_in_shard = self.names[piece_index : piece_index + 1] == [piece_id]
        lengths, state, length = [], 0, 0
        for word in text.split(" "):
            while (target := transitions[state].get(word)) is None or first_end[
                target
            ] >= limit:
                if state == 0:
                    break
                state = suffix_link[state]
                length = depth[state]
            else:
                state, length = target, length + 1
            lengths.append(length)
            limit += is_in_shard
        return lengths

    def maximal_matches(
        self, piece_id: PieceId, text: str, min_words: int
    ) -> list[tuple[int, int]]:
        """Return ``(start, end)`` word offsets of maximal matches with earlier text, at least ``min_words`` long."""
        lengths = self.matching_statistics(piece_id, text)
        return [
            (end - length, end)
            for end, (length, next_length) in enumerate(
                zip(lengths, [*lengths[1:], 0]), 1
            )
            if length >= min_words and next_length <= length
        ]
