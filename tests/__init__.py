"""Tests for the careatlas package."""
