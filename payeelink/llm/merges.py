"""Byte-pair encoding (BPE) for tokenizer files that use an end-of-word suffix."""

import heapq
import json
import unicodedata
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from payeelink.llm.batches import lists, offsets

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Latin, Greek, Cyrillic and general punctuation behave the same in all Unicode versions in use.
_FAST_PATH_TEXT_PATTERN = r"^[\x{0}-\x{52F}\x{2000}-\x{205F}]*$"
_MAX_VECTORIZED_LENGTH = 48


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: printable ones to themselves, others to U+0100 and up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


def _is_supported(config: dict) -> bool:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        model["type"] == "BPE"
        and bool(model["end_of_word_suffix"])
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and not any(
            token[name] for token in config["added_tokens"] for name in _TOKEN_OPTIONS
        )
        and config["decoder"] is None
    )


def concat_lists_by_bounds(parts: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive bounds."""
    return pa.ListArray.from_arrays(parts.offsets.take(bounds), parts.values)


class MergeTable:
    """The vocabulary and merge ranks of a ``tokenizer.json`` that lowercases and drops spaces."""

    def __init__(self, content: str | bytes) -> None:
        config = json.loads(content)
        if not _is_supported(config):
            raise ValueError(
                "the tokenizer must be lower-casing byte-level BPE with word ends"
            )
        model = config["model"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = model["vocab"] | self._special
        id_to_token = {token_id: token for token, token_id in vocabulary.items()}
        self.tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )
        self._inner_bytes, self._final_bytes = (
            np.array(
                [vocabulary[char + suffix] for char in _bytes_to_unicode()], np.int32
            )
            for suffix in ("", model["end_of_word_suffix"])
        )

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._never, self._edge = len(pairs), len(self.tokens)
        self._merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int32
        )
        self._rank_of = {
            vocabulary[left] << 32 | vocabulary[right]: rank
            for rank, (left, right) in enumerate(pairs)
        }
        sorted_entries = [*sorted(self._rank_of.items()), (2**63 - 1, self._never)]
        self._pair_keys, self._pair_ranks = np.array(sorted_entries).T.copy()

        self._pattern = (
            config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "|\n"
        )
        self._piece = regex.compile(self._pattern)
        special_pattern = "|".join(
            map(regex.escape, sorted(self._special, key=len, reverse=True))
        )
        self._special_token = regex.compile(f"({special_pattern or '(?!)'})")

    def encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode raw words as token ids. Words must be valid UTF-8 without ASCII whitespace."""
        words = words.cast(pa.string())
        use_fast_path = np.asarray(
            pc.match_substring_regex(words, _FAST_PATH_TEXT_PATTERN)
        )
        parts = [
            self._encode_lines(words.filter(use_fast_path), self._split_settled),
            self._encode_lines(words.filter(~use_fast_path), self._split_any),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(~use_fast_path, kind="stable"))
        )

    def _encode_lines(
        self, words: pa.Array, split: Callable[[str], list[str]]
    ) -> pa.ListArray:
        """Pre-tokenize the newline-joined words in bulk, then run BPE once per distinct piece."""
        lines = "\n".join([*words.to_numpy(zero_copy_only=False), ""])
        pieces = []
        for segment in self._special_token.split(lines):
            pieces += [segment] if segment in self._special else split(segment)
        pieces = pa.array(pieces, pa.string())
        is_newline = np.asarray(pc.equal(pieces, "\n"))
        encoded = pieces.filter(~is_newline).dictionary_encode()

        special_ids = pa.array(zip(self._special.values()), pa.list_(pa.int32()))
        ids = pa.concat_arrays([special_ids, self._merge(encoded.dictionary)])
        special_indices = pc.index_in(
            encoded.dictionary, pa.array(self._special, pa.string())
        )
        rows = pc.coalesce(
            special_indices, np.arange(len(special_ids), len(ids), dtype=np.int32)
        )
        bounds = np.append(0, np.flatnonzero(is_newline) - np.arange(len(words)))
        return concat_lists_by_bounds(ids.take(rows.take(encoded.indices)), bounds)

    def _split_settled(self, text: str) -> list[str]:
        # The tokenizer lowercases per character, so the Greek final-sigma rule must not apply.
        return self._piece.findall(
            unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        )

    def _split_any(self, text: str) -> list[str]:
        """Pre-tokenize with the tokenizers library: slower, but uses its exact Unicode tables."""
        normalizer, splitter = self._library_steps
        return [
            piece
            for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))
        ]

    @cached_property
    def _library_steps(
        self,
    ) -> tuple[normalizers.Normalizer, pre_tokenizers.PreTokenizer]:
        return (
            normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]),
            pre_tokenizers.Split(Regex(self._pattern), "removed", invert=True),
        )

    def _merge(self, pieces: pa.StringArray) -> pa.ListArray:
        """Merge each piece's lowest-rank pair (leftmost on ties) until no merge applies.

        Pieces of equal length are batched as matrix rows, padded with a sentinel on both sides.
        Each merge shortens a row by one symbol, so the row carries over to the next batch.
        """
        lengths = pc.binary_length(pieces).to_numpy()
        bounds = offsets(lengths)
        data = np.frombuffer(pieces.buffers()[2], np.uint8, bounds[-1])
        byte_ids = self._inner_bytes[data]
        byte_ids[bounds[1:] - 1] = self._final_bytes[data[bounds[1:] - 1]]

        results = [(np.empty(0, np.int64), np.empty(0, np.int32))]
        for index in np.flatnonzero(lengths > _MAX_VECTORIZED_LENGTH):
            ids = self._merge_long(byte_ids[bounds[index] : bounds[index + 1]].tolist())
            results.append((np.full(len(ids), index), np.array(ids, np.int32)))

        carryover = []
        for length in range(min(_MAX_VECTORIZED_LENGTH, lengths.max(initial=0)), 0, -1):
            piece_indices = np.flatnonzero(lengths == length)
            symbols = np.full((len(piece_indices), length + 2), self._edge, np.int32)
            symbols[:, 1:-1] = byte_ids[bounds[piece_indices, None] + np.arange(length)]
            new_rows = (
                piece_indices,
                symbols,
                self._ranks(symbols[:, :-1], symbols[:, 1:]),
            )
            piece_indices, symbols, ranks = map(
                np.concatenate, zip(new_rows, *carryover)
            )
            active = ranks.min(axis=1) < self._never
            results.append(
                (piece_indices[~active].repeat(length), symbols[~active, 1:-1].ravel())
            )
            carryover = [
                (
                    piece_indices[active],
                    *self._merge_once(symbols[active], ranks[active]),
                )
            ]
        piece_indices, ids = map(np.concatenate, zip(*results))
        return lists(piece_indices, pa.array(ids), len(pieces))

    def _merge_once(
        self, symbols: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(ranks))
        merge_pos = ranks.argmin(axis=1)
        merged = self._merged[ranks[rows, merge_pos]]
        left_mask = np.arange(ranks.shape[1]) < merge_pos[:, None]
        symbols = np.where(left_mask, symbols[:, :-1], symbols[:, 1:])
        ranks = np.where(left_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        symbols[rows, merge_pos] = merged
        ranks[rows, merge_pos - 1] = self._ranks(symbols[rows, merge_pos - 1], merged)
        ranks[rows, merge_pos] = self._ranks(merged, symbols[rows, merge_pos + 1])
        return symbols, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pair_keys, keys)
        return np.where(
            self._pair_keys[indices] == keys, self._pair_ranks[indices], self._never
        )

    def _merge_long(self, piece: list[int]) -> list[int]:
        """Apply BPE merges to one long piece in O(n log n), using a heap and a linked list."""
        symbols = [self._edge, *piece, self._edge]
        prev_pos = list(range(-1, len(piece) + 1))
        next_pos = list(range(1, len(piece) + 3))

        def rank_at(pos: int) -> int:
            return self._rank_of.get(
                symbols[pos] << 32 | symbols[next_pos[pos]], self._never
            )

        heap = [(rank_at(pos), pos) for pos in range(len(piece))]
        heapq.heapify(heap)
        while heap[0][0] < self._never:
            rank, pos = heapq.heappop(heap)
            if rank == rank_at(pos):
                right_pos = next_pos[pos]
                symbols[pos], symbols[right_pos] = int(self._merged[rank]), self._edge
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (rank_at(changed_pos), changed_pos))
        return [symbol for symbol in symbols if symbol != self._edge]
