"""Isotonic calibration: a non-decreasing mapping from raw scores to the positive label rate."""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, greatest, least, lit

_STEPS = 2000


@dataclass(frozen=True)
class IsotonicCurve:
    """A piecewise linear curve through ``(raw score, probability)`` knots, constant outside their range."""

    knots: tuple[tuple[float, float], ...]

    @classmethod
    def fit(
        cls, df: DataFrame, raw_score: Column, low: float, high: float
    ) -> "IsotonicCurve":
        """Fit the curve with the pool adjacent violators algorithm (PAVA).

        ``label`` counts are aggregated into fine bins of ``raw_score`` between ``low`` and ``high``. A negative
        pseudo-observation at ``low`` and a positive one at ``high`` anchor the endpoints, so empty input yields a
        straight line.
        """
        bin_col = F.round(
            (least(greatest(raw_score, lit(low)), lit(high)) - low)
            / (high - low)
            * _STEPS
        ).alias("step")
        bin_counts = sorted(
            map(tuple, df.groupBy(bin_col).agg(F.count("*"), F.sum("label")).collect())
        )
        pools = []
        for bin_index, count, positives in [
            (-1, 1, 0),
            *bin_counts,
            (_STEPS + 1, 1, 1),
        ]:
            start_bin = bin_index
            while pools and pools[-1][3] * count >= positives * pools[-1][2]:
                start_bin, _, prev_count, prev_positives = pools.pop()
                count, positives = count + prev_count, positives + prev_positives
            pools.append((start_bin, bin_index, count, positives))
        endpoints = {
            (bin_index, positives / count)
            for *bounds, count, positives in pools
            for bin_index in bounds
        }
        return cls(
            tuple(
                (low + bin_index / _STEPS * (high - low), probability)
                for bin_index, probability in sorted(endpoints)
            )
        )

    def apply(self, raw_score: Column) -> Column:
        """Return the calibrated probability for a raw score."""
        segments = [
            [x0, x1 - x0, y1 - y0]
            for (x0, y0), (x1, y1) in pairwise(self.knots)
            if y1 > y0
        ]

        def add_segment(acc: Column, segment: Column) -> Column:
            return acc + segment[2] * least(
                greatest((raw_score - segment[0]) / segment[1], lit(0.0)), lit(1.0)
            )

        return least(
            aggregate(array(*map(lit, segments)), lit(self.knots[0][1]), add_segment),
            lit(1.0),
        )
