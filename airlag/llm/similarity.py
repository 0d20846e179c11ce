"""What a Jaccard threshold implies, in whole numbers. The bounds work on NumPy arrays and on columns."""

from dataclasses import dataclass
from fractions import Fraction
from typing import Self, TypeVar

import numpy as np
from pyspark.sql import Column

Values = TypeVar("Values", np.ndarray, Column)


@dataclass(frozen=True)
class JaccardThreshold:
    """Two sets match if ``whole`` times their intersection is at least ``part`` times their union."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> Self:
        """The threshold for a similarity above 0 and up to 1, to four decimals."""
        fraction = Fraction(similarity).limit_denominator(10_000)
        if not 0 < fraction <= 1:
            raise ValueError(
                f"A Jaccard threshold must be above 0 and at most 1, not {similarity}."
            )
        return cls(fraction.numerator, fraction.denominator)

    def met_by(self, overlap: Values, both_sizes: Values) -> Values:
        """Whether sets match that share ``overlap`` elements and whose sizes add up to ``both_sizes``."""
        return overlap * (self.whole + self.part) >= both_sizes * self.part

    def allows(self, difference: Values, both_sizes: Values) -> Values:
        """Whether sets can match although ``difference`` elements are in only one of them."""
        return difference * (self.whole + self.part) <= both_sizes * (
            self.whole - self.part
        )

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """The least size of a matching set, which is also the least overlap with one."""
        return -(-size * self.part // self.whole)

    def largest_partner(self, size: np.ndarray, overlap: np.ndarray) -> np.ndarray:
        """The greatest size of a matching set that shares at most ``overlap`` elements."""
        return overlap * (self.whole + self.part) // self.part - size

    def largest_difference(self, size: np.ndarray) -> np.ndarray:
        """The most elements in which any matching set can differ."""
        return size * (self.whole - self.part) // self.part
