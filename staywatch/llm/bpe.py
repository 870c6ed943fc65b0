"""Linear-time byte-pair encoding (BPE) of a single word, using backtracking instead of merging.

Two tokens are *compatible* if running BPE on their concatenated text returns the same two tokens. A word
has exactly one segmentation in which all adjacent tokens are compatible, and that is its encoding
(Berglund and van der Merwe, 2023). The encoder scans from right to left, takes the longest token ending
at the current position, tries shorter ones while the pair is incompatible, and backtracks at a dead
end. Dead-end positions are memoized and never revisited, which keeps the running time linear.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping

import ahocorasick

NO_TOKEN = -1
PAIR_CACHE_SIZE = 2**18


class BoundedCache(dict):
    """A cache that computes values on a miss and evicts all entries when the total key weight exceeds its capacity."""

    def __init__(
        self,
        compute: Callable,
        capacity: int,
        weigh: Callable[..., int] = lambda key: 1,
    ) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._weigh = weigh
        self._load = 0

    def __missing__(self, key):
        weight = self._weigh(key)
        self._load += weight
        if self._load > self._capacity:
            self.clear()
            self._load = weight
        value = self[key] = self._compute(key)
        return value


class BacktrackingEncoder:
    """Encodes words over an alphabet of single characters.

    ``merges`` lists ``(left id, right id, merged id)`` in the order the merges were learned.
    """

    def __init__(
        self, alphabet: Mapping[str, int], merges: Iterable[tuple[int, int, int]]
    ) -> None:
        merges = list(merges)
        vocab_size = max([*alphabet.values(), *(merged for _, _, merged in merges)]) + 1
        self._merge_ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._ranks = [-1] * vocab_size
        self._halves = [None] * vocab_size
        token_to_text = {token: character for character, token in alphabet.items()}
        for rank, (left, right, merged) in enumerate(merges):
            # Skip unreachable tokens: if BPE does not produce a token from its own text, no encoding contains it.
            if (
                left in token_to_text
                and right in token_to_text
                and self._stay_apart((left, right), rank)
            ):
                token_to_text[merged] = token_to_text[left] + token_to_text[right]
                self._ranks[merged], self._halves[merged] = rank, (left, right)

        vocab = {text: token for token, text in token_to_text.items()}
        self._lengths = [0] * vocab_size
        self._shorter = [NO_TOKEN] * vocab_size
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for text, token in vocab.items():
            suffixes = (text[start:] for start in range(1, len(text)))
            self._shorter[token] = next(
                (vocab[suffix] for suffix in suffixes if suffix in vocab), NO_TOKEN
            )
            self._lengths[token] = len(text)
            self._matcher.add_word(text, token)
        self._matcher.make_automaton()
        self._compatible = BoundedCache(self._stay_apart, PAIR_CACHE_SIZE)

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word, which must be non-empty and contain only characters in the alphabet."""
        # The matcher yields the tokens ending at each position from longest to shortest.
        longest_by_end = dict(reversed(list(self._matcher.iter(word))))
        lengths = self._lengths
        suffix_tokens = self._shorter
        compatible = self._compatible
        token_stack = []
        dead_ends = set()
        end = len(word) - 1
        token = longest_by_end[end]
        while True:
            if token == NO_TOKEN:
                dead_ends.add(end)
                last_token = token_stack.pop()
                end = end + lengths[last_token]
                token = suffix_tokens[last_token]
            elif (
                token_stack and not compatible[token, token_stack[-1]]
            ) or end - lengths[token] in dead_ends:
                token = suffix_tokens[token]
            else:
                token_stack.append(token)
                end -= lengths[token]
                if end < 0:
                    return token_stack[::-1]
                token = longest_by_end[end]

    def _stay_apart(self, pair: tuple[int, int], rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Undoes the merges that built the tokens in reverse order. At each step, the two subtokens at the
        boundary must not have a merge that would take priority over the one just undone.
        """
        left, right = pair
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            if self._ranks[left] > self._ranks[right]:
                rank_limit = self._ranks[left]
                left = self._halves[left][1]
            elif self._ranks[right] >= 0:
                # Equal-rank merges apply left to right, so here the merge across the boundary wins a tie.
                rank_limit = self._ranks[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False
