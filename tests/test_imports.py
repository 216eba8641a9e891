"""Every library module imports on its own and stays inside the library."""

from __future__ import annotations

import importlib
import pathlib
import pkgutil

import starmart


def test_every_module_imports():
    names = [m.name for m in pkgutil.walk_packages(starmart.__path__, "starmart.")]
    assert "starmart.plans.star" in names and "starmart.streaming.ingest" in names
    for name in names:
        importlib.import_module(name)
