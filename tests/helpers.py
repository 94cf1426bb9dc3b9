"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import pkgutil

import payscope.jobs


def find_job(name: str):
    """The job function called ``name`` in any module of ``payscope.jobs``."""
    for info in pkgutil.iter_modules(payscope.jobs.__path__):
        module = importlib.import_module(f"payscope.jobs.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise KeyError(name)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, (decimal.Decimal, float)):
        f = float(value)
        return None if math.isnan(f) else float(f"{f:.10g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                           for v in r))


def assert_same_rows(spark_rows, duck_rows):
    a, b = normalise(spark_rows), normalise(duck_rows)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
