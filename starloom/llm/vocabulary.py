"""Byte-level BPE vocabulary: tokens, merge rules and the lookahead those rules require."""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import flag_run_starts
from starloom.llm.texts import Texts, owners

DEFAULT_FILE = "byte_bpe_50k.json"
# Bytes that map to their own code point in a vocabulary file. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]


class Vocabulary:
    """BPE tokens indexed by id, and the merge rules that produce them.

    Attributes:
        tokens: Token bytes, indexed by id.
        lengths: Token lengths in bytes, indexed by id.
        specials: Mapping of special tokens to ids. Each is encoded as a single token wherever it occurs.
        lookahead: A token ending at least this many bytes before the end of the text seen so far is final.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[bytes, bytes]],
        specials: Mapping[str, int],
    ):
        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        rules = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in merges
        ]
        self.tokens = pa.array(tokens, pa.binary())
        self.lengths = np.array(list(map(len, tokens)))
        self.specials = dict(specials)
        self.lookahead = compute_lookahead_bytes(rules, self.lengths.tolist())

        self._byte_ids = np.array([token_to_id[bytes([byte])] for byte in range(256)])
        self._products = np.array([merged for _, _, merged in rules], np.int64)
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        # Sorted copy of the ranks for vectorised lookups. The last entry is a sentinel for pairs with no merge rule.
        self._pairs, self._ranks = np.array(
            [*sorted(self._rank_of.items()), (1 << 62, len(rules))]
        ).T.copy()

    @classmethod
    def load(cls, path: str | Path | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``."""
        spec = json.loads(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
                encoding="utf-8"
            )
        )
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or spec["normalizer"]
        ):
            raise ValueError(
                "only byte-level BPE without a normaliser or a prefix space is supported"
            )
        non_printable_bytes = [
            byte for byte in range(256) if byte not in _PRINTABLE_BYTES
        ]
        byte_decoder = {
            256 + index: byte for index, byte in enumerate(non_printable_bytes)
        }

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        specials = {token["content"]: token["id"] for token in spec["added_tokens"]}
        id_to_token = {
            token_id: to_bytes(token) for token, token_id in model["vocab"].items()
        }
        id_to_token |= {
            token_id: content.encode() for content, token_id in specials.items()
        }
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        return cls(
            tokens,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            specials,
        )

    def merge_short(self, words: Texts) -> np.ndarray:
        """Encode a batch of short words in order, applying each word's lowest-rank merge per iteration."""
        ids, word_indices, positions = (
            self._byte_ids[words.data],
            owners(words.offsets),
            np.arange(len(words.data)),
        )
        no_merge_rank = len(self._products)
        output_ids = np.full(len(ids), -1)
        ranks, is_stale = np.full(len(ids), no_merge_rank), np.ones(len(ids), bool)
        while len(ids):
            is_word_start = flag_run_starts(word_indices)
            ranks[is_stale] = no_merge_rank
            pair_starts = np.flatnonzero(is_stale[:-1] & ~is_word_start[1:])
            pairs = ids[pair_starts] << 32 | ids[pair_starts + 1]
            lookup_indices = np.searchsorted(self._pairs, pairs)
            ranks[pair_starts] = np.where(
                self._pairs[lookup_indices] == pairs,
                self._ranks[lookup_indices],
                no_merge_rank,
            )

            word_starts = np.flatnonzero(is_word_start)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_starts),
                np.diff(word_starts, append=len(ids)),
            )
            is_finished = min_ranks == no_merge_rank
            output_ids[positions[is_finished]] = ids[is_finished]
            merge_mask = (ranks == min_ranks) & ~is_finished
            merge_mask &= ~np.roll(merge_mask, 1)
            ids[merge_mask] = self._products[ranks[merge_mask]]
            remaining = np.flatnonzero(~is_finished & ~np.roll(merge_mask, 1))
            ids, word_indices, positions, ranks, merge_mask = (
                values[remaining]
                for values in (ids, word_indices, positions, ranks, merge_mask)
            )
            is_stale = merge_mask | np.roll(merge_mask, -1)
        return output_ids[output_ids >= 0]

    def merge_long(self, word: bytes) -> np.ndarray:
        """Encode one word using a heap of pairs, avoiding the many iterations ``merge_short`` would need."""
        ids = [*self._byte_ids[np.frombuffer(word, np.uint8)].tolist(), -1]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(ids) + 1))
        heap = []

        def get_pair_rank(left: int) -> int | None:
            return (
                self._rank_of.get(ids[left] << 32 | ids[next_pos[left]])
                if left >= 0
                else None
            )

        def push_pairs(*positions: int) -> None:
            for left in positions:
                if (rank := get_pair_rank(left)) is not None:
                    heapq.heappush(heap, (rank, left))

        push_pairs(*range(len(word)))
        while heap:
            rank, left = heapq.heappop(heap)
            if get_pair_rank(left) == rank:
                right = next_pos[left]
                ids[left], ids[right] = int(self._products[rank]), -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pairs(prev_pos[left], left)
        return np.array([token_id for token_id in ids if token_id >= 0], np.int64)


def compute_lookahead_bytes(
    rules: Sequence[tuple[int, int, int]], lengths: Sequence[int]
) -> int:
    """Return an upper bound on the trailing bytes whose tokenization can change when text is appended.

    The unstable suffix grows leftwards only through merges of increasing rank: if its first token may be
    ``right``, the merge of ``left`` and ``right`` may or may not apply, so the suffix extends over ``left``
    (compare Berglund and van der Merwe, 2023). ``max_suffix_bytes`` holds the longest such suffix that can
    start with each token. The bound requires every token to be produced before a merge uses it.
    """
    max_suffix_bytes = [0] * len(lengths)
    used_ids = set()
    for left, right, merged in rules:
        if merged in used_ids:
            raise ValueError(
                "a merge uses a token that a later merge builds, so no lookahead is sure to suffice"
            )
        used_ids.update((left, right))
        max_suffix_bytes[left] = max(
            max_suffix_bytes[left], max_suffix_bytes[right] + lengths[left]
        )
        max_suffix_bytes[merged] = max(max_suffix_bytes[merged], max_suffix_bytes[left])
    return max(max_suffix_bytes)
