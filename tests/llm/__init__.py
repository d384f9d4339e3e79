"""Tests for the corpus operators. All text constructed in these tests is synthetic."""
