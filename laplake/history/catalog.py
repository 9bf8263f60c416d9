"""Metadata for the race-history exports: table classifications and data quality rules."""

from laplake.operators.quality import ForeignKey, InRange, NotNull, UniqueKey

# Master data describes entities; transactional data records events.
TABLE_CLASSES = {
    "circuits": "master",
    "constructors": "master",
    "finish_statuses": "master",
    "drivers": "master",
    "seasons": "master",
    "races": "transactional",
    "race_results": "transactional",
    "lap_times": "transactional",
    "pit_stops": "transactional",
    "driver_standings": "transactional",
}

# History tables that predate the lake's medallion layers: all current exports plus retired ones.
LEGACY_TABLES = (
    *TABLE_CLASSES,
    "constructor_results",
    "constructor_standings",
    "qualifying",
    "results",
    "sprint_results",
    "status",
)

QUALITY_RULES = (
    NotNull("drivers", "dob"),
    NotNull("races", "race_date"),
    NotNull("race_results", "points"),
    NotNull("lap_times", "lap"),
    InRange("circuits", "lat", -90, 90),
    InRange("circuits", "lng", -180, 180),
    InRange("race_results", "points", 0, 50),
    InRange("lap_times", "lap_ms", 1, 3_600_000),
    UniqueKey("race_results", ("race_id", "driver_id")),
    UniqueKey("lap_times", ("race_id", "driver_id", "lap")),
    UniqueKey("pit_stops", ("race_id", "driver_id", "stop_no")),
    ForeignKey("races", "season_id", "seasons"),
    ForeignKey("races", "circuit_id", "circuits"),
    ForeignKey("race_results", "race_id", "races"),
    ForeignKey("race_results", "driver_id", "drivers"),
    ForeignKey("race_results", "constructor_id", "constructors"),
    ForeignKey("race_results", "status_id", "finish_statuses"),
    ForeignKey("lap_times", "race_id", "races"),
    ForeignKey("lap_times", "driver_id", "drivers"),
    ForeignKey("pit_stops", "race_id", "races"),
    ForeignKey("pit_stops", "driver_id", "drivers"),
    ForeignKey("driver_standings", "race_id", "races"),
    ForeignKey("driver_standings", "driver_id", "drivers"),
)
