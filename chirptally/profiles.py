"""Presets that define what a report tracks and its time windows."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Profile:
    """Configuration for one type of report.

    ``name`` selects the rows of the keyword and entity tables. A report spans ``cycles``
    consecutive windows. ``top_hashtags`` is the number of hashtags each window contributes to the
    report; ``None`` includes all of them.
    """

    name: str
    window_seconds: int
    top_hashtags: int | None = None
    cycles: int = 5

    def __post_init__(self) -> None:
        if self.window_seconds < 1 or self.cycles < 1:
            raise ValueError("window_seconds and cycles must be at least 1")
        if self.top_hashtags is not None and self.top_hashtags < 1:
            raise ValueError("top_hashtags must be at least 1, or None for all")

    @property
    def report_seconds(self) -> int:
        return self.window_seconds * self.cycles


CANDIDATES = Profile("candidates", window_seconds=15)
PARTIES = Profile("parties", window_seconds=300, top_hashtags=5)

PROFILES = {profile.name: profile for profile in (CANDIDATES, PARTIES)}
