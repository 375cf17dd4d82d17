"""Reference SQL (DuckDB dialect) stating what the queries return, used to test them.

Each ``sql/<query>.sql`` file is one statement over views named ``ed_visits``, ``dispensings`` and
``area_lookup``. Shared labelling steps are written once in ``sql/_<name>.cte`` files, lists of common table
expressions that a statement pulls in with an ``@<name>@`` marker.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def fragments() -> dict[str, str]:
    out = {}
    for f in os.listdir(SQL_DIR):
        if f.startswith("_") and f.endswith(".cte"):
            with open(os.path.join(SQL_DIR, f)) as fh:
                out[f[1:-4]] = fh.read().strip().rstrip(",")
    return out


def expand(sql: str, parts: dict[str, str]) -> str:
    for _ in range(4):
        sql = re.sub(r"@(\w+)@", lambda m: parts[m.group(1)], sql)
    return sql


def oracle_queries() -> dict[str, str]:
    frags = fragments()
    out = {}
    for f in sorted(os.listdir(SQL_DIR)):
        if f.endswith(".sql"):
            with open(os.path.join(SQL_DIR, f)) as fh:
                out[f[:-4]] = expand(fh.read(), frags)
    return out
