"""Find periodic runs within tiles of words, for one band of periods.

A sufficiently long run crosses one of the tile's evenly spaced boundaries by a guaranteed margin.
The Z-function at that boundary gives the end of the run for all periods at once, and the Z-function
of the reversed words gives its start (Main and Lorentz, "An O(n log n) algorithm for finding all
repetitions in a string", 1984). Words are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from newsieve.llm.arrays import RaggedArray, run_start_mask, concat_ranges

_NUM_PROBES = 6


@dataclass(frozen=True)
class PeriodBand:
    """The periods in the range [`lowest`, 2 * `lowest`).

    A run with such a period qualifies if at least `matches` consecutive words equal the word one
    period later. `matches` is at least 2 * `lowest`.
    """

    lowest: int
    matches: int

    @property
    def spacing(self) -> int:
        """The distance between consecutive boundaries."""
        return (self.matches + 1) // 2

    @property
    def margin(self) -> int:
        """The number of matches guaranteed to follow the first boundary inside a run."""
        return self.matches - self.spacing + 1


def find_tile_runs(
    tiles: RaggedArray, band: PeriodBand
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (tile, period, start, end) for each run with enough matches that is maximal in its tile.

    The period is the run's smallest period. A run may be yielded more than once.
    """
    skip_until = (-1, 0)
    for tile, boundary in zip(*_find_candidate_boundaries(tiles, band)):
        if (tile, boundary) <= skip_until:
            continue
        words = tiles.values[tiles.bounds[tile] : tiles.bounds[tile + 1]]
        forward_z = z_function(words[boundary:], 2 * band.lowest)
        for run in _find_runs_at_boundary(words, boundary, forward_z, band):
            yield tile, *run
        # Two different periods can't both hold for the sum of their lengths (Fine and Wilf), so
        # boundaries well inside a run can't produce a new run and are skipped.
        skip_until = (
            tile,
            boundary + int(forward_z[band.lowest :].max()) - 3 * band.lowest,
        )


def z_function(words: np.ndarray, n_shifts: int) -> np.ndarray:
    """Return the common prefix length of `words` and its suffix at each shift in [1, `n_shifts`)."""
    z = [0] * n_shifts
    left = right = 0
    for shift in (np.flatnonzero(words[1:n_shifts] == words[0]) + 1).tolist():
        match_len = min(z[shift - left], right - shift) if shift < right else 0
        if shift + match_len >= right:
            match_len += _common_prefix_length(
                words[match_len:], words[shift + match_len :]
            )
            left, right = shift, shift + match_len
        z[shift] = match_len
    return np.array(z)


def _find_runs_at_boundary(
    words: np.ndarray, boundary: int, forward_z: np.ndarray, band: PeriodBand
) -> list[list[int]]:
    """Return [period, start, end] for each run that extends at least the margin past `boundary`.

    `forward_z` is the Z-function at the boundary. It is also used to discard periods that are
    multiples of a smaller period.
    """
    periods = band.lowest + np.flatnonzero(forward_z[band.lowest :] >= band.margin)
    max_match_end = np.maximum.accumulate(np.arange(len(forward_z)) + forward_z)
    min_periods = np.searchsorted(max_match_end, periods)
    periods = periods[(min_periods == periods) | (periods % min_periods != 0)]
    if not len(periods):
        return []

    anchor = boundary + band.lowest + band.margin
    backward_z = z_function(words[:anchor][::-1], 2 * band.lowest)
    starts = anchor - periods - backward_z[periods]
    ends = boundary + periods + forward_z[periods]
    runs = np.stack([periods, starts, ends], axis=1)
    return runs[ends - starts - periods >= band.matches].tolist()


def _find_candidate_boundaries(
    tiles: RaggedArray, band: PeriodBand
) -> tuple[list[int], list[int]]:
    """Return the tile and position of each boundary where a period's Z-value may reach the margin.

    A few words within the margin are probed, vectorised over all tiles. For prose this prunes
    nearly all boundaries.
    """
    last_pos = tiles.lengths - band.lowest - band.margin
    counts = np.maximum(last_pos // band.spacing + 1, 0)
    tile = np.repeat(np.arange(len(tiles)), counts)
    pos = concat_ranges(0, counts) * band.spacing
    flat_pos = tiles.bounds[tile] + pos
    words = np.append(tiles.values, np.full(2 * band.lowest, -1, tiles.values.dtype))

    shifted = sliding_window_view(words, band.lowest)[flat_pos + band.lowest]
    candidates, shift = np.divmod(
        np.flatnonzero(shifted == words[flat_pos, None]), band.lowest
    )
    for offset in np.unique(np.linspace(1, band.margin - 1, _NUM_PROBES, dtype=int)):
        probe_pos = flat_pos[candidates] + offset
        is_match = words[probe_pos] == words[probe_pos + band.lowest + shift]
        candidates = candidates[is_match]
        shift = shift[is_match]
    candidates = candidates[run_start_mask(candidates)]
    return tile[candidates].tolist(), pos[candidates].tolist()


def _common_prefix_length(longer: np.ndarray, shorter: np.ndarray) -> int:
    offset, chunk_size = 0, 32
    while offset < len(shorter):
        chunk = shorter[offset : offset + chunk_size]
        mismatches = longer[offset : offset + len(chunk)] != chunk
        if mismatches[first_mismatch := int(mismatches.argmax())]:
            return offset + first_mismatch
        offset = offset + len(chunk)
        chunk_size = 2 * chunk_size
    return offset
