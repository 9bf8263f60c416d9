"""Batch jobs that build and refresh the bronze, silver and gold layers."""
