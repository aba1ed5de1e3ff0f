"""Fill-in-the-middle: documents cut in three and reordered, so that a model learns to fill gaps.

The bytes of many texts are moved together.  Cuts give each part of a text its place in the
output; a difference array holds where that displacement changes, its running sum is the
displacement of every byte, and one scatter writes all outputs.  Restoring reads the same
displacements back with a gather.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearcast.llm.arrow_text import blocks, text_array

# Written before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

_WHITE_SPACE = np.zeros(256, bool)
_WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _draws(seed: int, key: Column) -> list[Column]:
    """Four numbers of 32 bits that depend on the seed and the row's key only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _unit_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """End of every unit: a word with the white space before it, or the white space that ends a text."""
    space = _WHITE_SPACE[data]
    ends = ~space & np.append(space[1:], True)
    ends[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def _displacement(starts: np.ndarray, shifts: np.ndarray, size: int) -> np.ndarray:
    """Shift of every byte, given where (in order) each shift begins to hold."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(shifts, prepend=0))
    return np.cumsum(change[:-1])


def _place(data: np.ndarray, at: np.ndarray, marker: bytes) -> None:
    for i, byte in enumerate(marker):
        data[at + i] = byte


def _arrange(data: np.ndarray, offsets: np.ndarray, form: np.ndarray, draws: np.ndarray, markers: tuple):
    """(units, characters of prefix and middle, output bytes, output offsets) of a block of texts."""
    starts, stops = offsets[:-1], offsets[1:]
    ends = _unit_ends(data, offsets)
    before = np.searchsorted(ends, starts, "right")
    units = np.searchsorted(ends, stops, "right") - before
    ends = np.append(ends, 0)
    moved = form != "plain"
    cuts = np.sort(draws % (units[:, None] + 1), axis=1)
    # A plain text is all prefix.
    cut = np.where((cuts > 0) & moved[:, None], ends[before[:, None] + cuts - 1], starts[:, None])
    first, second = np.where(moved, cut[:, 0], stops), np.where(moved, cut[:, 1], stops)

    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    counts = characters[first] - characters[starts], characters[second] - characters[first]

    p, s, m = (len(marker) for marker in markers)
    sizes = stops - starts + np.where(moved, p + s + m, 0)
    out_offsets = np.concatenate(([0], np.cumsum(sizes)))
    out = out_offsets[:-1]
    prefix, suffix = first - starts, stops - second
    suffix_first = form == "spm"
    to_prefix = out + np.where(moved, np.where(suffix_first, s + suffix + p, p), 0)
    to_suffix = out + np.where(moved, np.where(suffix_first, s, p + prefix + s), 0)
    to_middle = out + np.where(moved, p + s + prefix + suffix + m, 0)

    begins = np.stack((starts, first, second), axis=1).ravel()
    places = np.stack((to_prefix, to_middle, to_suffix), axis=1).ravel()
    target = np.arange(len(data)) + _displacement(begins, places - begins, len(data))
    written = np.empty(out_offsets[-1], np.uint8)
    written[target] = data
    for marker, place in zip(markers, (to_prefix, to_suffix, to_middle), strict=True):
        _place(written, place[moved] - len(marker), marker)
    return units, counts, written, out_offsets


def _occurrences(data: np.ndarray, marker: bytes) -> np.ndarray:
    """Start of every occurrence, then a position that lies behind any text."""
    last = len(data) - len(marker) + 1
    hits = np.ones(max(last, 0), bool)
    for i, byte in enumerate(marker):
        hits &= data[i:i + len(hits)] == byte
    return np.append(np.flatnonzero(hits), len(data) + 1)


def _put_back(data: np.ndarray, offsets: np.ndarray, form: np.ndarray, markers: tuple) -> pa.Array:
    """The texts that a block of outputs was made from."""
    starts, stops = offsets[:-1], offsets[1:]
    found = [_occurrences(data, marker) for marker in markers]

    def following(marker: int, position: np.ndarray) -> np.ndarray:
        return found[marker][np.searchsorted(found[marker], position)]

    p, s, m = (len(marker) for marker in markers)
    moved, suffix_first = form != "plain", form == "spm"
    at_prefix, at_suffix = following(0, starts), following(1, starts)
    at_middle = following(2, np.maximum(at_prefix, at_suffix).clip(max=len(data)))
    prefix, suffix, middle = at_prefix + p, at_suffix + s, at_middle + m
    prefix_end, suffix_end = np.where(suffix_first, at_middle, at_suffix), np.where(suffix_first, at_prefix, at_middle)
    # Without its markers an output is taken as a plain text.
    moved &= (middle <= stops) & (np.where(suffix_first, at_suffix, at_prefix) == starts)
    prefix, prefix_end = np.where(moved, prefix, starts), np.where(moved, prefix_end, stops)
    middle, middle_end = np.where(moved, middle, stops), stops
    suffix, suffix_end = np.where(moved, suffix, stops), np.where(moved, suffix_end, stops)

    sizes = np.stack((prefix_end - prefix, middle_end - middle, suffix_end - suffix), axis=1)
    restored = np.concatenate(([0], np.cumsum(sizes.sum(axis=1))))
    begins = np.concatenate(([0], np.cumsum(sizes.ravel())))[:-1]
    sources = np.stack((prefix, middle, suffix), axis=1).ravel()
    source = np.arange(restored[-1]) + _displacement(begins, sources - begins, restored[-1])
    return text_array(data[source], restored)


def _checked(markers: tuple[str, str, str]) -> tuple[bytes, ...]:
    encoded = tuple(marker.encode() for marker in markers)
    if len(set(encoded)) < 3 or any(not m or any(m[0] in other[1:] for other in encoded) for m in encoded):
        raise ValueError("markers must differ, and their first characters must occur nowhere else in them")
    return encoded


def rearrange(docs: DataFrame, key: str = "doc_id", seed: int = 42, share: int = 50, suffix_first: int = 80,
              markers: tuple[str, str, str] = MARKERS, into: str = "fim") -> DataFrame:
    """``docs`` with a struct ``into``: n_units, form, prefix_chars, middle_chars and output.

    ``share`` percent of the texts are cut at two places between units (words with the white
    space before them), drawn from ``seed`` and the row's ``key``, so a rerun gives the same
    result.  Of these, ``suffix_first`` percent have the form 'spm' (suffix, prefix, middle), the
    others 'psm'.  The rest stay 'plain', with null lengths: also empty and null texts (output '')
    and texts that hold a marker.  Rows that are equal in key and text get equal outputs; a null
    key counts as ''.  A column that already has the name ``into`` is replaced.
    """
    encoded = _checked(markers)
    text, (one, two, plain, order) = F.col("text"), _draws(seed, F.col(key))
    holds_marker = reduce(Column.__or__, [F.contains(text, F.lit(marker)) for marker in markers])
    stays = F.coalesce(F.length(text) == 0, F.lit(True)) | holds_marker | (plain % 100 >= share)
    form = F.when(stays, "plain").when(order % 100 < suffix_first, "spm").otherwise("psm")

    @F.arrow_udf("struct<n_units: long, form: string, prefix_chars: long, middle_chars: long, output: string>")
    def arranged(texts: pa.Array, forms: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        names = np.array(forms.to_pylist(), dtype=object)
        draws = np.stack((one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False)), axis=1)
        parts = []
        for rows, data, offsets in blocks(texts):
            units, (prefix, middle), output, ends = _arrange(data, offsets, names[rows], draws[rows], encoded)
            unmoved = names[rows] == "plain"
            parts.append(pa.StructArray.from_arrays(
                [pa.array(units, pa.int64()), forms[rows].cast(pa.string()), pa.array(prefix, pa.int64(), mask=unmoved),
                 pa.array(middle, pa.int64(), mask=unmoved), text_array(output, ends)],
                ["n_units", "form", "prefix_chars", "middle_chars", "output"]))
        return pa.concat_arrays(parts)

    return docs.withColumn(into, arranged(text, form, one, two))


def restore(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an output of ``rearrange`` was made from; a null output gives ''."""
    encoded = _checked(markers)

    @F.arrow_udf("string")
    def restored(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        names = np.array(forms.fill_null("plain").to_pylist(), dtype=object)
        return pa.concat_arrays([_put_back(data, offsets, names[rows], encoded)
                                 for rows, data, offsets in blocks(outputs)])

    return restored(output, form)
