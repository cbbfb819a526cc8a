"""Vectorised byte pair encoding of words, using greedy matching followed by verification.

A token sequence is the BPE encoding of its text if and only if each token is the encoding of its
own text and every adjacent pair is *compatible*: encoding their concatenated text merges nothing
across the token boundary (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). Words
are therefore tokenized in bulk by greedy longest match, all boundaries are verified together, and
only the words that fail fall back to sequential merging.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from tellerline.llm.arrays import search_sorted_keys

_NO_MERGE_RANK = np.iinfo(np.int64).max
_ID_BITS = 32


class Merges:
    """BPE merge rules as (left, right, result) token ids, highest priority first.

    A *symbol* is a base token that no rule produces. ``size`` is the vocabulary size.
    ``whole_words`` maps additional tokens to their symbol sequences, which must not occur inside
    longer words.
    """

    def __init__(
        self,
        rules: Sequence[tuple[int, int, int]],
        size: int,
        whole_words: Mapping[int, Sequence[int]],
    ):
        left_ids, right_ids, merged_ids = np.array(rules, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged_ids))
        self._left, self._right, self._rank = np.full((3, size), -1)
        self._left[merged_ids], self._right[merged_ids], self._rank[merged_ids] = (
            left_ids,
            right_ids,
            ranks,
        )
        inputs_defined = np.maximum(self._rank[left_ids], self._rank[right_ids]) < ranks
        if not inputs_defined.all() or (self._rank[merged_ids] != ranks).any():
            raise ValueError(
                "Each token must be made by one merge, before any merge that uses it"
            )

        pair_keys = left_ids << _ID_BITS | right_ids
        self._pair_ranks = np.argsort(pair_keys)
        self._pairs = pair_keys[self._pair_ranks]
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._rules = list(rules)

        # A token is unreachable if an earlier merge crosses the boundary between its two inputs.
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._rank < 0).tolist()
        }
        for (left, right, result), is_compatible in zip(
            rules, self.compatible(left_ids, right_ids, ranks)
        ):
            if is_compatible and left in token_symbols and right in token_symbols:
                token_symbols[result] = token_symbols[left] + token_symbols[right]
        self._trie = _Trie({**token_symbols, **whole_words})

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Encode words, given as a ragged array of symbols, to token ids. No word may be empty."""
        tokens, token_offsets = self.propose(symbols, offsets)
        word_indices = np.arange(len(offsets) - 1)
        token_to_word = np.repeat(word_indices, np.diff(token_offsets))
        boundaries = np.flatnonzero(token_to_word[:-1] == token_to_word[1:])
        is_valid = self.compatible(
            tokens[boundaries],
            tokens[boundaries + 1],
            np.full(len(boundaries), _NO_MERGE_RANK),
        )
        failed_words = np.flatnonzero(np.bincount(token_to_word[boundaries[~is_valid]]))

        spans = zip(offsets[failed_words].tolist(), offsets[failed_words + 1].tolist())
        merged = [self.merge(symbols[start:stop].tolist()) for start, stop in spans]
        proposed = pa.ListArray.from_arrays(token_offsets, tokens.astype(np.int32))
        word_indices[failed_words] = len(word_indices) + np.arange(len(failed_words))
        return pa.concat_arrays([proposed, pa.array(merged, proposed.type)]).take(
            word_indices
        )

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word left to right by greedy longest match, returning a ragged array."""
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        longest_tokens, token_ends = self._trie.longest_matches(symbols, word_ends)
        is_token_start = np.zeros(len(symbols), bool)
        positions = offsets[:-1]
        while len(positions):
            is_token_start[positions] = True
            positions = token_ends[
                positions[token_ends[positions] < word_ends[positions]]
            ]
        starts = np.flatnonzero(is_token_start)
        return longest_tokens[starts], np.searchsorted(starts, offsets)

    def compatible(
        self, left_ids: np.ndarray, right_ids: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Check for each token pair that no merge below its rank limit crosses the boundary.

        Undoes the merges that produced the two tokens in reverse order. At each step, the tokens on
        either side of the boundary must not have a rule that precedes the merge just undone.
        """
        is_compatible, pending = np.ones(len(left_ids), bool), np.arange(len(left_ids))
        while len(pending):
            has_conflict, pair_indices = search_sorted_keys(
                self._pairs, left_ids << _ID_BITS | right_ids
            )
            has_conflict[has_conflict] = (
                self._pair_ranks[pair_indices] < rank_limits[has_conflict]
            )
            is_compatible[pending[has_conflict]] = False

            left_rank = self._rank[left_ids]
            right_rank = self._rank[right_ids]
            undo_left = left_rank > right_rank
            left_ids = np.where(undo_left, self._right[left_ids], left_ids)
            right_ids = np.where(undo_left, right_ids, self._left[right_ids])
            # A rule applies left to right, so on a tie the boundary merges before the right token.
            rank_limits = np.where(undo_left, left_rank, right_rank + 1)
            is_active = ~has_conflict & (np.maximum(left_rank, right_rank) >= 0)
            pending, left_ids, right_ids, rank_limits = (
                x[is_active] for x in (pending, left_ids, right_ids, rank_limits)
            )
        return is_compatible

    def merge(self, symbols: list[int]) -> list[int]:
        """Encode one word with standard BPE, merging in priority order, leftmost match first."""
        get_rank = self._rank_of.get
        tokens = [None, *symbols, None]
        prev_links = list(range(-1, len(tokens)))
        next_links = list(range(1, len(tokens) + 1))
        ranks = map(get_rank, zip(symbols, symbols[1:]))
        queue = [(rank, pos) for pos, rank in enumerate(ranks, 1) if rank is not None]
        heapq.heapify(queue)
        while queue:
            rank, pos = heapq.heappop(queue)
            left, right, result = self._rules[rank]
            right_pos = next_links[pos]
            if tokens[pos] != left or tokens[right_pos] != right:
                continue
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            tokens[pos], tokens[right_pos] = result, None
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((tokens[prev_pos], result))) is not None:
                heapq.heappush(queue, (rank, prev_pos))
            if (rank := get_rank((result, tokens[next_pos]))) is not None:
                heapq.heappush(queue, (rank, pos))
        return [token for token in tokens if token is not None]


class _Trie:
    """Trie of tokens by symbol sequence. Edges are sorted by ``node << 32 | symbol``; root is 0."""

    def __init__(self, token_symbols: Mapping[int, Sequence[int]]):
        children: dict[int, int] = {}
        tokens: dict[int, int] = {}
        for token, symbols in token_symbols.items():
            node = 0
            for symbol in symbols:
                node = children.setdefault(node << _ID_BITS | symbol, len(children) + 1)
            tokens[node] = token
        self._edges, self._children = np.array(sorted(children.items())).T.copy()
        self._tokens = np.full(len(children) + 1, -1)
        self._tokens[list(tokens)] = list(tokens.values())

    def longest_matches(
        self, symbols: np.ndarray, max_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest token at each position and its end offset, bounded by ``max_ends``."""
        starts = np.arange(len(symbols))
        longest_tokens = symbols.astype(np.int64)
        ends = starts + 1
        nodes, depth = np.zeros(len(symbols), np.int64), 0
        while len(starts):
            found, edges = search_sorted_keys(
                self._edges, nodes << _ID_BITS | symbols[starts + depth]
            )
            starts = starts[found]
            nodes = self._children[edges]
            depth = depth + 1
            tokens = self._tokens[nodes]
            matched = starts[tokens >= 0]
            longest_tokens[matched], ends[matched] = (
                tokens[tokens >= 0],
                matched + depth,
            )
            in_bounds = starts + depth < max_ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return longest_tokens, ends
