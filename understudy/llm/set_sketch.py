"""SetSketch: a compact, mergeable and locality-sensitive sketch for sets (Ertl, 2021).

Each element draws an exponentially distributed value per register. A register stores the minimum
over the set, quantized to one of 65,536 exponentially spaced levels. The probability that two sets
match on a register is at least their Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np

from understudy.llm.arrays import mix64, offsets_to_row_indices

_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
_MAX_POINTS_PER_BATCH = 256
_GRID = np.linspace(0, 1, 9)
_GRID_REFINEMENTS = 3


@dataclass(frozen=True)
class SetSketch:
    """Parameters for a family of sketches. Each sketch is a row of 16-bit registers.

    Attributes:
        n_registers: registers per sketch. The standard error of a similarity estimate is at most
            ``0.5 / sqrt(n_registers)``.
        base: ratio between adjacent quantization levels.
        rate: rate of the exponential distribution, which keeps singleton sets above level 0.
    """

    n_registers: int
    base: float = 1.001
    rate: float = 20.0

    def registers(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one sketch per set of 64-bit hashes. An empty set has all registers at 0.

        Each element's values are generated in ascending order, as a Poisson process whose points
        are assigned to random registers. Sampling stops once they exceed all of the set's minima,
        so n elements and m registers take O(n + m log m) steps rather than O(n * m).
        """
        minima = np.full((len(offsets) - 1, self.n_registers), np.inf)
        set_ids = offsets_to_row_indices(offsets)
        last_times = np.zeros(len(elements))
        n_drawn = 0
        while len(elements):
            n_points = min(max(n_drawn, 1), _MAX_POINTS_PER_BATCH)
            steps = (
                np.arange(n_drawn + 1, n_drawn + n_points + 1, dtype=np.uint64)
                * _STREAM_STEP
            )
            random_bits = mix64(elements + steps[:, None])
            interarrival_times = -np.log(
                ((random_bits >> 32).view(np.int64) + 0.5) / 2**32
            )
            times = last_times + np.cumsum(interarrival_times, axis=0)
            register_ids = (random_bits & 0xFFFFFFFF).view(
                np.int64
            ) * self.n_registers >> 32
            np.minimum.at(
                minima.ravel(),
                (set_ids * self.n_registers + register_ids).ravel(),
                times.ravel(),
            )
            active = np.flatnonzero(times[-1] < minima.max(axis=1)[set_ids])
            elements = elements[active]
            set_ids = set_ids[active]
            last_times = times[-1][active]
            n_drawn += n_points
        values = minima / (self.rate * self.n_registers)
        levels = np.floor(1 - np.log(values) / np.log(self.base))
        return np.clip(levels, 0, _MAX_REGISTER_VALUE).astype("<u2")

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of two sets."""
        return np.maximum(left, right)

    def similarity(
        self,
        sketch: np.ndarray,
        size: int,
        other_sketches: np.ndarray,
        other_sizes: np.ndarray,
    ) -> np.ndarray:
        """Estimate one set's Jaccard similarity with each of the others by maximum likelihood.

        The likelihood models the counts of higher, lower and equal registers given both set sizes.
        It is concave, so an iteratively refined grid search finds the maximum.
        """
        n_higher = (sketch > other_sketches).sum(axis=1, keepdims=True)
        n_lower = (sketch < other_sketches).sum(axis=1, keepdims=True)
        n_equal = self.n_registers - n_higher - n_lower
        size_frac = (size / (size + other_sizes))[:, None]
        max_similarity = np.minimum(
            size_frac / (1 - size_frac), (1 - size_frac) / size_frac
        )

        low = np.zeros_like(max_similarity)
        high = max_similarity
        for _ in range(_GRID_REFINEMENTS):
            grid = low + (high - low) * _GRID
            p_higher = self._chance_of_higher_level(size_frac - (1 - size_frac) * grid)
            p_lower = self._chance_of_higher_level(1 - size_frac - size_frac * grid)
            log_likelihood = (
                n_higher * _safe_log(p_higher)
                + n_lower * _safe_log(p_lower)
                + n_equal * _safe_log(1 - p_higher - p_lower)
            )
            best = np.take_along_axis(
                grid, log_likelihood.argmax(axis=1)[:, None], axis=1
            )
            step = (high - low) * _GRID[1]
            low = np.maximum(best - step, 0)
            high = np.minimum(best + step, max_similarity)
        return best[:, 0]

    def _chance_of_higher_level(self, exclusive_fraction: np.ndarray) -> np.ndarray:
        return -np.log1p(-exclusive_fraction * (1 - 1 / self.base)) / np.log(self.base)


def band_keys(sketches: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` registers to a 64-bit key, seeded by the band index."""
    bands = sketches.reshape(len(sketches), sketches.shape[1] // band_size, band_size)
    keys = np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * _STREAM_STEP
    for register in range(band_size):
        keys = mix64(keys + bands[:, :, register])
    return keys.view(np.int64)


def _safe_log(probabilities: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(probabilities, 1e-300))
