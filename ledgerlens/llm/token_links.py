"""Align two tokenizations of a batch of documents using Arrow kernels on the flattened tokens."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Separators that follow an id in serialized groups: within a side, between sides, between groups, end of document.
_SEPARATORS = (",", "|", ";", "")


@dataclass(frozen=True, eq=False)
class Tokens:
    """One tokenization, flattened across documents. ``bounds`` holds the token byte offsets in the concatenated
    documents, and ``end_keys`` packs each token's document index with its end offset within that document.
    """

    lists: pa.ListArray
    ids: np.ndarray
    document: np.ndarray
    bounds: np.ndarray
    end_keys: np.ndarray

    @classmethod
    def flattened(cls, id_lists: pa.ListArray, token_lengths: pa.Array) -> Tokens:
        ids = pc.list_flatten(id_lists)
        id_lists = pa.ListArray.from_arrays(
            pc.subtract(id_lists.offsets, id_lists.offsets[0]), ids
        )
        doc_indices = pc.list_parent_indices(id_lists).to_numpy()
        bounds = np.insert(pc.cumulative_sum(token_lengths.take(ids)).to_numpy(), 0, 0)
        end_offsets = bounds[1:] - bounds[id_lists.offsets.to_numpy()][doc_indices]
        return cls(
            id_lists,
            ids.to_numpy(),
            doc_indices,
            bounds,
            pack_keys(doc_indices, end_offsets),
        )

    def holding(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Return the index of the token containing each byte offset in the concatenated documents."""
        token_spans = pa.ListArray.from_arrays(
            self.bounds, pa.nulls(int(self.bounds[-1]))
        )
        return pc.list_parent_indices(token_spans).to_numpy()[byte_offsets]


@dataclass(frozen=True, eq=False)
class Alignment:
    """Two aligned tokenizations of the same bytes. ``a_last`` and ``b_last`` index each group's last token, in order."""

    a: Tokens
    b: Tokens
    a_last: np.ndarray
    b_last: np.ndarray

    @classmethod
    def of(cls, a: Tokens, b: Tokens) -> Alignment:
        """Align two tokenizations, ending a group at every token boundary they share."""
        a_ends = pa.table(
            {"end": a.end_keys, "a": np.arange(len(a.ids), dtype=np.int32)}
        )
        b_ends = pa.table(
            {"end": b.end_keys, "b": np.arange(len(b.ids), dtype=np.int32)}
        )
        shared_ends = a_ends.join(b_ends, "end", join_type="inner", use_threads=False)
        return cls(
            a,
            b,
            *(np.sort(shared_ends[side].to_numpy(), kind="stable") for side in "ab"),
        )

    def links(self) -> pa.ListArray:
        """Return each document's overlapping token pairs (``a_id``, ``b_id``) with their occurrence ``count``.

        Every overlap ends where one of its tokens ends, so there is one link per A token, plus one per B token that
        does not end on a shared boundary.
        """
        a, b = self.a, self.b
        is_unaligned = np.ones(len(b.ids), bool)
        is_unaligned[self.b_last] = False
        unaligned = np.flatnonzero(is_unaligned)
        a_ids = np.concatenate([a.ids, a.ids[a.holding(b.bounds[unaligned + 1] - 1)]])
        b_ids = np.concatenate([b.ids[b.holding(a.bounds[1:] - 1)], b.ids[unaligned]])
        links = pa.table(
            {
                "document": np.concatenate([a.document, b.document[unaligned]]),
                "pair": pack_keys(a_ids, b_ids),
            }
        )
        link_counts = links.group_by(["document", "pair"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        doc_indices, pairs, counts = (
            column.to_numpy() for column in link_counts.sort_by("document").columns
        )
        entries = pa.StructArray.from_arrays(
            [*unpack_keys(pairs), counts.astype(np.int32)], ["a_id", "b_id", "count"]
        )
        offsets = np.searchsorted(doc_indices, np.arange(len(a.lists) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), entries)

    def group_ends(self) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the cumulative token count at the end of each group, per side and document."""
        doc_indices = self.a.document[self.a_last]
        offsets = np.searchsorted(self.a_last, self.a.lists.offsets.to_numpy()).astype(
            np.int32
        )
        return tuple(
            pa.ListArray.from_arrays(
                offsets, last_indices + 1 - side.lists.offsets.to_numpy()[doc_indices]
            )
            for side, last_indices in ((self.a, self.a_last), (self.b, self.b_last))
        )

    def group_texts(self, id_strings: pa.StringArray) -> pa.StringArray:
        """Serialize each document's groups as ``a1,a2|b1;a3|b2,b3``.

        ``id_strings`` comes from `build_id_strings` and must cover both vocabularies.
        """
        a = self.a
        b = self.b
        num_separators = len(_SEPARATORS)
        a_codes = a.ids * num_separators
        b_codes = b.ids * num_separators
        a_offsets = a.lists.offsets.to_numpy()
        b_offsets = b.lists.offsets.to_numpy()
        a_codes[self.a_last] += _SEPARATORS.index("|")
        b_codes[self.b_last] += _SEPARATORS.index(";")
        last_in_doc = b_offsets[1:][np.diff(b_offsets) > 0] - 1
        b_codes[last_in_doc] = b.ids[last_in_doc] * num_separators + _SEPARATORS.index(
            ""
        )

        # Interleave the sides: a group's B tokens start after its last A token and run to the end of the group.
        side_switches = np.zeros(len(a.ids) + len(b.ids) + 1, bool)
        side_switches[self.a_last + 1 + np.insert(self.b_last + 1, 0, 0)[:-1]] = True
        side_switches[self.a_last + self.b_last + 2] = True
        is_b = np.logical_xor.accumulate(side_switches[:-1])
        codes = np.empty(len(is_b), np.int32)
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = a_codes, b_codes
        return pc.binary_join(
            pa.ListArray.from_arrays(a_offsets + b_offsets, id_strings.take(codes)), ""
        )


def build_id_strings(vocab_size: int) -> pa.StringArray:
    """Build a lookup table of decimal strings for all ids below ``vocab_size``, one per trailing separator."""
    decimal_ids = pa.array(np.repeat(np.arange(vocab_size), len(_SEPARATORS))).cast(
        pa.string()
    )
    return pc.binary_join_element_wise(
        decimal_ids, pa.array(_SEPARATORS * vocab_size), ""
    )


def pack_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack two 32-bit integers into one 64-bit key, which hashes faster and preserves the pair's sort order."""
    return np.asarray(high, np.int64) << 32 | np.asarray(low)


def unpack_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> 32).astype(np.int32), keys.astype(np.int32)
