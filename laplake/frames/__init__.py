"""Join telemetry with lap state to build silver, gold and clean frame datasets."""
