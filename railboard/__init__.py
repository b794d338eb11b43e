"""Rail feed analytics on Spark: from raw position feeds to a live train board and its history."""

__version__ = "0.1.0"
