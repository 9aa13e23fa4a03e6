"""Independent SQL statements of what some jobs return, used to test them.

Each ``<name>.sql`` file beside the plan and streaming modules states one mart's result in
plain SQL over the raw tables (registered as views under their table names),
with the default parameters written in. They are written the long way round
(OR joins, full outer joins, unions, DISTINCT) so that the rewrites in the
DataFrame code are checked against a different formulation.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("giftlens.plans", "giftlens.streaming")


def _files():
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                yield entry.name[: -len(".sql")], entry


def available() -> list[str]:
    """Names of jobs that have a reference statement."""
    return sorted(name for name, _ in _files())


def statement(name: str) -> str:
    for found, entry in _files():
        if found == name:
            return entry.read_text(encoding="utf-8")
    raise KeyError(name)
