"""Look up a job function by name across the plan modules."""

from __future__ import annotations

import importlib

PLAN_MODULES = ["cleaning", "profiling", "features", "encoding", "validation", "models", "ingest", "panels"]


def find_job(name: str):
    for mod_name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"demandcast.plans.{mod_name}")
        except ModuleNotFoundError:
            continue
        for attr in (name, f"{name}_job"):
            if hasattr(mod, attr):
                return getattr(mod, attr)
    raise LookupError(name)
