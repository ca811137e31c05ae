"""Structured Streaming jobs that keep staged tables and aggregates current
from streams of feed arrivals."""
