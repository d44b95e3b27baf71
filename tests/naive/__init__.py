"""Naive reference implementations of the named queries, in plain Python and processing one record at a time.

``EXPECTED`` maps a query name to a function that computes its expected rows from the input tables. For approximate
or non-deterministic queries, ``CHECKS`` maps the name to a function that asserts the results are within bounds.
"""

from __future__ import annotations

import inspect

from tests.naive import bounds, clicks, stored, topics


def _public_functions(*modules):
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


EXPECTED = _public_functions(topics, stored, clicks)
CHECKS = _public_functions(bounds)
