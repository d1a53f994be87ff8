"""Exact byte-pair encoding (BPE) by backtracking (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of that
pair's text. The sequence is therefore unique and can be found left to right: try the longest token first, fall back
to shorter ones, and backtrack when none is valid. Dead-end positions are marked in a bitfield and never revisited,
which keeps the search linear in the length of the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

import ahocorasick

_NONE = -1
_PAIR_CACHE_SIZE = 500_000


class BacktrackingEncoder:
    """BPE encoder for the pieces in ``vocab``. Higher ``scores`` merge first, and ties go to the leftmost pair.

    ``scores`` is indexed by token ID. Out-of-vocabulary characters fall back to the ``byte_ids`` of their UTF-8 bytes.
    """

    def __init__(
        self, vocab: Mapping[str, int], scores: Sequence[float], byte_ids: Sequence[int]
    ) -> None:
        self._ids, self._byte_ids = vocab, byte_ids
        self._scores = {piece: scores[token] for piece, token in vocab.items()}
        self._pieces = [""] * len(scores)
        self._shorter = [_NONE] * len(scores)
        self._automaton = ahocorasick.Automaton()
        for piece, token in vocab.items():
            prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
            self._pieces[token] = piece
            self._shorter[token] = next(
                (vocab[prefix] for prefix in prefixes if prefix in vocab), _NONE
            )
            self._automaton.add_word(piece, (len(piece) - 1, token))
        self._automaton.make_automaton()
        self._lengths = [len(piece) for piece in self._pieces]
        self._fitting: dict[int, bool] = {}

    def merge(self, text: str) -> list[str]:
        """Tokenize a short text with naive BPE: merge the highest-scoring adjacent pair until no merge applies."""
        parts, scores = list(text), self._scores
        while candidates := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        ]:
            i = min(candidates)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, prev_token: int, token: int) -> bool:
        """Return whether BPE reproduces the token pair from its text. The first token is checked on its own."""
        pair = [
            self._pieces[token_id]
            for token_id in (prev_token, token)
            if token_id != _NONE
        ]
        return self.merge("".join(pair)) == pair

    def encode(self, text: str) -> list[int]:
        """Encode a text as token IDs."""
        longest_matches = {
            end - offset: token for end, (offset, token) in self._automaton.iter(text)
        }
        if len(longest_matches) == len(text):
            return self._search(longest_matches, 0, len(text))
        tokens, start = [], 0
        for position, character in enumerate(text):
            if position not in longest_matches:
                tokens += self._search(longest_matches, start, position)
                tokens += [self._byte_ids[byte] for byte in character.encode()]
                start = position + 1
        return tokens + self._search(longest_matches, start, len(text))

    def _search(
        self, longest_matches: Mapping[int, int], start: int, stop: int
    ) -> list[int]:
        """Return the tokens from ``start`` to ``stop``, given the longest token that begins at each position."""
        if len(self._fitting) > _PAIR_CACHE_SIZE:
            self._fitting.clear()
        lengths = self._lengths
        next_prefix = self._shorter
        pair_cache = self._fitting
        vocab_size = len(self._pieces)
        dead_ends = bytearray(((stop - start) >> 3) + 1)
        tokens = [_NONE]
        position = 0
        span_length = stop - start
        token = longest_matches.get(start)
        while position < span_length:
            end = position + lengths[token]
            if not dead_ends[end >> 3] >> (end & 7) & 1:
                pair_key = tokens[-1] * vocab_size + token
                if (is_valid := pair_cache.get(pair_key)) is None:
                    is_valid = pair_cache[pair_key] = self._fits(tokens[-1], token)
                if is_valid:
                    tokens.append(token)
                    position = end
                    token = longest_matches.get(start + end)
                    continue
            while (token := next_prefix[token]) == _NONE:
                dead_ends[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= lengths[token]
        return tokens[1:]
