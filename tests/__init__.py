"""Tests for the laplake library."""
