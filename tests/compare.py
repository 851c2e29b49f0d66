"""Helpers for comparing actual and expected query results."""

import importlib
import importlib.util
import math


def get_reference_implementation(query):
    """Return a query's pure Python reference implementation, or None. Only exact queries have one."""
    module_name = query.__module__.rsplit(".", 1)[1]
    if not importlib.util.find_spec(f"tests.expected.{module_name}"):
        return None
    return getattr(
        importlib.import_module(f"tests.expected.{module_name}"), query.__name__, None
    )


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order and allowing for floating-point rounding."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    non_key_indices = {
        index
        for row in expected
        for index, value in enumerate(row)
        if not isinstance(value, str | int | bytes | list | None)
    }

    def get_comparison_key(row):
        return repr(
            [value for index, value in enumerate(row) if index not in non_key_indices]
        )

    missing = sorted(
        set(map(get_comparison_key, expected)) - set(map(get_comparison_key, actual))
    )
    unexpected = sorted(
        set(map(get_comparison_key, actual)) - set(map(get_comparison_key, expected))
    )
    assert (
        not missing and not unexpected
    ), f"missing {missing[:3]}, unexpected {unexpected[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=get_comparison_key), sorted(expected, key=get_comparison_key)
    ):
        for index in non_key_indices:
            if isinstance(expected_row[index], float) and actual_row[index] is not None:
                assert math.isclose(
                    actual_row[index], expected_row[index], rel_tol=1e-9
                ), (actual_row, expected_row)
            else:
                assert expected_row[index] == actual_row[index], (
                    actual_row,
                    expected_row,
                )
