"""Lap and track analytics: timing, driving, distance traces, corners and incidents."""
