"""A word-to-token-id dictionary, compiled into a memory-mapped minimal acyclic transducer.

Each arc consumes a byte and emits the ids common to all words that use it, as early as possible
(Mihov and Maurel 2000). Equivalent states are then merged, so words share suffixes as well as
prefixes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from payeelink.llm.batches import lists, offsets, concat_ranges

_NO_OUTPUT, _NOT_FINAL = 0, -1
_STORAGE_DTYPE = "<i4"
_MAX_STATES = 2**23 - 1


@dataclass(frozen=True)
class Transducer:
    """A finite-state transducer stored as flat arrays. The last state is the start state.

    ``arc_keys`` holds ``256 * state + byte`` in ascending order. Output ``n`` is the slice of
    ``output_ids`` from ``output_bounds[n]`` to ``output_bounds[n + 1]``.
    """

    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_outputs: np.ndarray
    final_outputs: np.ndarray
    output_bounds: np.ndarray
    output_ids: np.ndarray

    @classmethod
    def compile(cls, entries: Mapping[bytes, Sequence[int]]) -> Transducer:
        """Build the minimal transducer that accepts exactly these words and emits their ids."""
        outputs: dict[tuple[int, ...], int] = {(): _NO_OUTPUT}
        states: dict[tuple[int, tuple[tuple[int, int, int], ...]], int] = {}

        def intern_output(ids: tuple[int, ...]) -> int:
            return outputs.setdefault(ids, len(outputs))

        def build_state(
            words: list[tuple[bytes, tuple[int, ...]]], depth: int, num_emitted: int
        ) -> int:
            final_output, arcs = _NOT_FINAL, []
            for label, group in groupby(
                words, lambda entry: entry[0][depth : depth + 1]
            ):
                group = list(group)
                common_ids = commonprefix([ids for _, ids in group])
                if label:
                    target = build_state(group, depth + 1, len(common_ids))
                    arcs.append(
                        (label[0], target, intern_output(common_ids[num_emitted:]))
                    )
                else:
                    final_output = intern_output(common_ids[num_emitted:])
            return states.setdefault((final_output, tuple(arcs)), len(states))

        build_state(sorted((word, tuple(ids)) for word, ids in entries.items()), 0, 0)
        if len(states) > _MAX_STATES:
            raise ValueError(
                f"a transducer holds {_MAX_STATES} states, not {len(states)}"
            )
        arcs = [
            (256 * state_id + label, target, output)
            for (_, outgoing_arcs), state_id in states.items()
            for label, target, output in outgoing_arcs
        ]
        sentinel_arc = (256 * len(states), 0, _NO_OUTPUT)
        columns = (
            *zip(*arcs, sentinel_arc),
            [final_output for final_output, _ in states],
            offsets([len(ids) for ids in outputs]),
            list(chain.from_iterable(outputs)),
        )
        return cls(*(np.array(values, _STORAGE_DTYPE) for values in columns))

    def to_bytes(self) -> bytes:
        """Serialize as a header of array lengths followed by the arrays."""
        arrays = [getattr(self, field.name) for field in fields(self)]
        return (
            np.concatenate([list(map(len, arrays)), *arrays])
            .astype(_STORAGE_DTYPE)
            .tobytes()
        )

    @classmethod
    def map_file(cls, path: str) -> Transducer:
        """Memory-map a serialized transducer, so all processes on a machine share its pages."""
        data = np.memmap(path, _STORAGE_DTYPE, mode="r").view(np.ndarray)
        lengths, arrays = np.split(data, [len(fields(cls))])
        return cls(*np.split(arrays, np.cumsum(lengths)[:-1]))

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words found and each word's token ids (empty if not found)."""
        word_offsets = np.frombuffer(
            words.buffers()[1], np.int32, len(words) + 1, 4 * words.offset
        )
        data = np.frombuffer(words.buffers()[2], np.uint8)
        found = np.zeros(len(words), bool)
        word_indices = []
        outputs = []
        active = np.arange(len(words))
        positions = word_offsets[:-1]
        states = np.full(len(words), len(self.final_outputs) - 1, np.int32)
        while True:
            at_end = positions == word_offsets[active + 1]
            word_indices.append(active[at_end])
            outputs.append(self.final_outputs[states[at_end]])
            found[word_indices[-1]] = outputs[-1] != _NOT_FINAL
            if at_end.all():
                break
            active = active[~at_end]
            positions = positions[~at_end]
            keys = 256 * states[~at_end] + data[positions]
            arcs = np.searchsorted(self.arc_keys, keys)
            has_arc = self.arc_keys[arcs] == keys
            active = active[has_arc]
            positions = positions[has_arc] + 1
            arcs = arcs[has_arc]
            states = self.arc_targets[arcs]
            word_indices.append(active)
            outputs.append(self.arc_outputs[arcs])

        word_indices = np.concatenate(word_indices)
        outputs = np.concatenate(outputs)
        emit_mask = found[word_indices] & (outputs != _NO_OUTPUT)
        starts = self.output_bounds[outputs[emit_mask]]
        lengths = self.output_bounds[outputs[emit_mask] + 1] - starts
        ids = pa.array(self.output_ids[concat_ranges(starts, lengths)])
        return found, lists(word_indices[emit_mask].repeat(lengths), ids, len(words))
