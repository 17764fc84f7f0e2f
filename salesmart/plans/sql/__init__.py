"""Reference SQL for the jobs, in DuckDB's dialect.

Each ``<name>.sql`` file states what job ``name`` returns, over views named
after the raw tables. The tests run it in DuckDB and compare its rows with the
Spark job. A file may start with ``-- needs: a, b`` to use shared building
blocks (current feeds, the fact, the cleaned dimension, ...); ``load`` puts
the blocks it needs, and the blocks they need, in front as common table
expressions.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)


@cache
def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _needs(name: str) -> list[str]:
    match = _NEEDS.search(_text(name))
    return [n.strip() for n in match.group(1).split(",")] if match else []


def _body(name: str) -> str:
    return _NEEDS.sub("", _text(name)).strip().rstrip(";")


def _ordered_blocks(name: str, seen: list[str]) -> list[str]:
    for block in _needs(name):
        if block not in seen:
            _ordered_blocks(block, seen)
            seen.append(block)
    return seen


def load(name: str) -> str:
    """The complete statement for ``name``, with its building blocks."""
    blocks = _ordered_blocks(name, [])
    body = _body(name)
    if not blocks:
        return body
    ctes = ",\n".join(f"{b} AS (\n{_body(b)}\n)" for b in blocks)
    if re.match(r"(?is)^with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of all SQL files that are complete queries (not only blocks)."""
    names = []
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("block_"):
            names.append(entry.name[:-4])
    return sorted(names)
