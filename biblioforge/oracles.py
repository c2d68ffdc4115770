"""Collect the plain-SQL cross-check statements kept beside the operators.

Every module constant named ``<QUERY>_SQL`` in the statement modules is
returned under the lowercase query name.
"""

from __future__ import annotations

import importlib

STATEMENT_MODULES = (
    "biblioforge.operators.marts_sql",
    "biblioforge.operators.clean_sql",
    "biblioforge.operators.impact_sql",
    "biblioforge.operators.preprints_sql",
    "biblioforge.plans.checks_sql",
    "biblioforge.sources.api_pages_sql",
    "biblioforge.plans.ingest_sql",
    "biblioforge.plans.history_sql",
    "biblioforge.plans.legacy_sql",
    "biblioforge.plans.refresh_sql",
)


def load_oracles() -> dict[str, str]:
    out: dict[str, str] = {}
    for mod_name in STATEMENT_MODULES:
        mod = importlib.import_module(mod_name)
        for attr, value in vars(mod).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str):
                out[attr[: -len("_SQL")].lower()] = value
    return out
