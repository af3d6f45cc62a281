"""Test helpers: input builders, pure Python reference implementations of the jobs, and assertions."""

import pytest

pytest.register_assert_rewrite("tests.support.compare", "tests.support.shapes")
