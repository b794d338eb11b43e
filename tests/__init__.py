"""Tests for the railboard library."""
