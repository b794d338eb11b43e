"""Tests for staging, which stores a micro-batch compactly for the duration of its load."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from railboard import tables
from railboard.streaming import sink
from railboard.streaming.feeds import load_position_messages, load_snapshot_messages
from tests.builders import messages


def test_staged_batch_is_cleaned_up_when_load_fails(spark):
    with pytest.raises(ZeroDivisionError), sink.staged(spark.range(3)) as staged_df:
        staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
        assert staging_dir.exists() and staged_df.count() == 3
        raise ZeroDivisionError
    assert not staging_dir.exists()
