"""Captured packets: validation, decoding into typed columns, profiling and sensor checks."""
