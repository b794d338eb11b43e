"""Settings that control job behavior and naming."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from railboard.feeds import FEED_NAMES, POSITION_FEED

STALE_AFTER_SECONDS = 45


@dataclass(frozen=True)
class Settings:
    """Settings for a deployment.

    Attributes:
        stale_after_seconds: A train not seen for longer than this is stale.
        network_name: Prefix for default topic names and for source names in feed health.
        topic_names: Per-feed overrides of the default topic name, ``<network_name>.<feed>.raw``.
        topic_partitions: Topic partition count per feed. Defaults to 3 for positions, else 1.
        strict: Fail a load on the first invalid message instead of quarantining it.
        wall_clock: Measure ages against wall-clock time. By default the latest fetch time is
            used, so that replaying historical data reproduces the board as of that time.
    """

    stale_after_seconds: int = STALE_AFTER_SECONDS
    network_name: str = "rail"
    topic_names: Mapping[str, str] = field(default_factory=dict)
    topic_partitions: Mapping[str, int] = field(default_factory=dict)
    strict: bool = False
    wall_clock: bool = False

    def __post_init__(self) -> None:
        if self.stale_after_seconds < 1:
            raise ValueError("stale_after_seconds must be at least 1")
        if unknown := {*self.topic_names, *self.topic_partitions} - set(FEED_NAMES):
            raise ValueError(
                f"unknown feeds {sorted(unknown)}; there are {list(FEED_NAMES)}"
            )
        if any(count < 1 for count in self.topic_partitions.values()):
            raise ValueError("a topic needs at least one partition")
        if not all(
            re.fullmatch(r"[A-Za-z0-9._-]+", self.topic(name)) for name in FEED_NAMES
        ):
            raise ValueError("topic names consist of letters, digits, '.', '_' and '-'")

    def topic(self, feed_name: str) -> str:
        """Return the topic name for a feed."""
        return self.topic_names.get(feed_name, f"{self.network_name}.{feed_name}.raw")

    def partitions(self, feed_name: str) -> int:
        """Return the partition count for a feed's topic."""
        return self.topic_partitions.get(
            feed_name, 3 if feed_name == POSITION_FEED.name else 1
        )

    def health_name(self, feed_name: str) -> str:
        """Return a feed's source name in the feed health and feed history tables."""
        return f"{self.network_name}_{feed_name}"


DEFAULT_SETTINGS = Settings()
