"""Run configuration: the run timestamp, target funder and project URL prefix."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime


@dataclass(frozen=True)
class Settings:
    """Parameters for a single run.

    Jobs derive all timestamps and the current date from `run_at` instead of the system clock, so
    retrying a task or an entire run produces the same rows.
    """

    run_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    funder: str = "Enterprise Board"
    url_prefix: str = "https://grants.example/project/"

    def __post_init__(self) -> None:
        if self.run_at.utcoffset() is None:
            raise ValueError("run_at needs a time zone")

    @property
    def today(self) -> date:
        """The run date in UTC."""
        return self.run_at.astimezone(UTC).date()


# Named queries default to this fixed run timestamp so that their results are reproducible.
PINNED_SETTINGS = Settings(run_at=datetime(2026, 6, 29, 6, 0, tzinfo=UTC))
