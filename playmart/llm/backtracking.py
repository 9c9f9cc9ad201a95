"""Byte-pair encoding (BPE) in a single left-to-right pass with backtracking.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE encoding of its
own text. The encoder therefore tries the longest token at each position, accepts it if it is compatible with the
previous token, and otherwise tries shorter ones or backtracks. A text and each of its prefixes have a unique
encoding, so dead-end positions are marked and never retried, which keeps the running time linear.
"""

from collections.abc import Mapping

import ahocorasick

from playmart.llm.segments import BoundedCache

_PAIR_CACHE_SIZE = 400_000
_NO_MERGE_SCORE = float("-inf")


class BacktrackingEncoder:
    """Tokenizer equivalent to applying BPE merges highest score first, with ties going to the leftmost pair.

    An out-of-vocabulary character is emitted as its own token.
    """

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._compatible = BoundedCache(
            lambda pair: self.merge("".join(pair)) == list(pair), _PAIR_CACHE_SIZE
        )
        self._formed = BoundedCache(
            lambda piece: self.merge(piece) == [piece], 2 * len(scores)
        )
        self._shorter = BoundedCache(self._longest_proper_prefix, 2 * len(scores))
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[str]:
        longest_match = [*text, ""]
        for last_index, (offset, piece) in self._automaton.iter(text):
            longest_match[last_index - offset] = piece
        compatible = self._compatible
        valid = self._formed
        next_prefix = self._shorter
        failed = bytearray(len(text) // 8 + 1)
        tokens, pos, token = [], 0, longest_match[0]
        while pos < len(text):
            end = pos + len(token)
            if not token:
                failed[pos >> 3] |= 1 << (pos & 7)
                pos -= len(tokens[-1])
                token = next_prefix[tokens.pop()]
            elif not failed[end >> 3] >> (end & 7) & 1 and (
                compatible[tokens[-1], token] if tokens else valid[token]
            ):
                tokens.append(token)
                pos, token = end, longest_match[end]
            else:
                token = next_prefix[token]
        return tokens

    def merge(self, text: str) -> list[str]:
        """Run the reference BPE algorithm. It is quadratic, and only used on the text of one or two tokens."""
        get_score, parts = self._scores.get, list(text)
        pair_scores = [
            get_score(left + right, _NO_MERGE_SCORE)
            for left, right in zip(parts, parts[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE_SCORE:
            i = pair_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i > 0:
                pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], _NO_MERGE_SCORE)
            if i < len(pair_scores):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], _NO_MERGE_SCORE)
        return parts

    def _longest_proper_prefix(self, piece: str) -> str:
        prefix = piece[:-1]
        while len(prefix) > 1 and prefix not in self._scores:
            prefix = prefix[:-1]
        return prefix
