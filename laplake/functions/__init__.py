"""Column expressions shared by all jobs: duration formatting, arithmetic and string parsing."""
