"""Business rules for enriching raw calls."""

from dataclasses import dataclass


@dataclass(frozen=True)
class EnrichmentRules:
    """Enrichment thresholds. Use the same rules for training and scoring.

    Attributes:
        zone: Time zone used to derive a call's hour of day.
        odd_hours: Inclusive range of local hours that count as odd hours.
        repeat_seconds: A call is a repeat if the same caller started another at most this many seconds earlier.
        duration_categories: Pairs of inclusive upper bound in seconds and category name, in ascending order.
        longest_category: Fallback category for all other durations, including null.
        area_code_pattern: Regular expression whose first capture group is the area code.
    """

    zone: str = "Europe/Berlin"
    odd_hours: tuple[int, int] = (2, 4)
    repeat_seconds: int = 7200
    duration_categories: tuple[tuple[int, str], ...] = (
        (300, "Short"),
        (600, "Medium"),
        (1200, "Long"),
    )
    longest_category: str = "Very Long"
    area_code_pattern: str = r"(\d{3})"


DEFAULT_RULES = EnrichmentRules()

# The producer reports a call at most this many seconds after it started.
MAX_LATENESS_SECONDS = 1_000_000
