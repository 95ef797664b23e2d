"""Histogram bands for bucketing viewers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, element_at, expr, lit


@dataclass(frozen=True)
class Bands:
    """Histogram bands labelled by exclusive upper bound, plus a final unbounded band.

    Each edge is multiplied by ``unit`` for comparison and followed by ``suffix`` in its label.
    """

    edges: tuple[int, ...]
    unit: int = 1
    suffix: str = ""

    @property
    def labels(self) -> list[str]:
        bounded_labels = [f"{edge}{self.suffix}" for edge in self.edges]
        return [*bounded_labels, f"more than {bounded_labels[-1]}"]

    def number(self, column: str) -> Column:
        """Return the 1-based band number for each value in ``column``."""
        cases = " ".join(
            f"WHEN `{column}` < {edge * self.unit} THEN {band_number}"
            for band_number, edge in enumerate(self.edges, start=1)
        )
        return expr(f"CASE {cases} ELSE {len(self.edges) + 1} END")

    def label(self, band_number_col: str) -> Column:
        return element_at(lit(self.labels), col(band_number_col))


# Band upper bounds, in completed views and in viewing hours per day respectively.
FINISHED_VIEW_BANDS = Bands(edges=(5, 10, 20, 30, 40, 50, 60))
VIEWING_TIME_BANDS = Bands(
    edges=(1, 2, 4, 6, 8, 10, 12, 14, 16, 18, 20), unit=3600, suffix=" h"
)
