"""Tests for the quayline library."""
