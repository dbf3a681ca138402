"""Percentage metrics and their Green/Yellow/Red quality flags."""

from dataclasses import dataclass

from smeltery.functions.sql import literal

# Ordered by increasing severity.
FLAGS = ("Green", "Yellow", "Red")


@dataclass(frozen=True)
class Thresholds:
    """Percentages of bad values above which a metric is flagged Yellow or Red."""

    yellow: float = 10.0
    red: float = 30.0

    def __post_init__(self) -> None:
        if not 0 <= self.yellow <= self.red:
            raise ValueError(
                f"expected 0 <= yellow <= red, got {self.yellow} and {self.red}"
            )

    def flag(self, percentage: str) -> str:
        """Return the quality flag for a percentage, or null if the percentage is null."""
        return (
            f"CASE WHEN {percentage} > {literal(self.red)} THEN 'Red' "
            f"WHEN {percentage} > {literal(self.yellow)} THEN 'Yellow' "
            f"WHEN {percentage} IS NOT NULL THEN 'Green' END"
        )


DEFAULT_THRESHOLDS = Thresholds()


def percent(numerator: str, denominator: str) -> str:
    """Compute an unrounded percentage; null if the denominator is zero or either input is null."""
    return f"try_divide(100D * ({numerator}), {denominator})"
