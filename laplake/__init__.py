"""A Spark lakehouse for racing-game telemetry and race history."""

__version__ = "0.1.0"
