"""Shared test data builders, fixtures and assertion helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
