"""Reference SQL kept beside the jobs it describes.

Each ``<name>.sql`` file states in plain SQL (DuckDB dialect, tables as
views under their own names) what the job of the same name returns. A
``{valid_trips}`` placeholder stands for the valid-trip subquery, and
``{{kind:field}}`` for a typed field of the JSON ``body`` column (kind is
int, text, time or bool; ``{{isobj}}`` tests for a JSON object).
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def load_sql(name: str, folder: str = _HERE) -> str:
    with open(os.path.join(folder, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    if "{valid_trips}" in text:
        with open(os.path.join(_HERE, "valid_trips.sql"), encoding="utf-8") as fh:
            valid = "\n".join(l for l in fh.read().splitlines() if not l.startswith("--"))
        text = text.replace("{valid_trips}", valid)
    return re.sub(r"\{\{(\w+)(?::([\w.]+))?\}\}", lambda m: _json_field(m.group(1), m.group(2)), text)


_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})$"


def _json_field(kind: str, field: str | None) -> str:
    if kind == "isobj":
        return "coalesce(try(json_type(body)) = 'OBJECT', false)"
    t = f"try(json_type(body, '$.{field}'))"
    s = f"json_extract_string(body, '$.{field}')"
    if kind == "int":
        return f"(CASE WHEN {t} IN ('UBIGINT', 'BIGINT') THEN try_cast({s} AS BIGINT) END)"
    if kind == "text":
        return f"(CASE WHEN {t} = 'VARCHAR' THEN {s} END)"
    if kind == "bool":
        return f"(CASE WHEN {t} = 'BOOLEAN' THEN try_cast({s} AS BOOLEAN) END)"
    if kind == "time":
        return (f"(CASE WHEN {t} = 'VARCHAR' AND regexp_matches({s}, '{_ISO_INSTANT}') "
                f"THEN try_cast({s} AS TIMESTAMPTZ) END)")
    if kind == "absent":
        return f"({t} IS NULL OR {t} = 'NULL')"
    raise ValueError(kind)


def available(folder: str = _HERE) -> list[str]:
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql"))
