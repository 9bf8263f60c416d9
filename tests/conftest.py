"""Make the shared fixtures available to the tests."""

from tests.support.fixtures import (
    empty_dir,
    lake,
    large_dir,
    rough_dir,
    sample_dir,
    settings,
    spark,
)

__all__ = [
    "empty_dir",
    "lake",
    "large_dir",
    "rough_dir",
    "sample_dir",
    "settings",
    "spark",
]
