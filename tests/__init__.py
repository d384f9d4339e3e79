"""Test suite. Enables pytest assertion rewriting so shared helpers report values on failure."""

import pytest

pytest.register_assert_rewrite("tests.support")
