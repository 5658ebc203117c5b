"""Reference SQL (DuckDB dialect) stating what several operators return.

Each ``.sql`` file is one named result written over the stored tables
(``raw_listings``, ``crawl_runs``, ``listing_pages``, ``listing_extract``,
``short_term_listings``, ``short_term_stays``) or over other named results listed on its ``-- depends:`` line.  ``reference_sql``
chains a result with everything it depends on into one query, which the tests
run in DuckDB and compare with the Spark operator.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _depends(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- depends:"):
            return [d.strip() for d in line.split(":", 1)[1].split(",") if d.strip()]
    return []


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """One DuckDB query computing ``name`` from the stored tables."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in _depends(_read(n)):
            visit(d)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_read(n).strip()}\n)" for n in order[:-1]]
    body = "\n".join(line for line in _read(name).splitlines() if not line.startswith("--")).strip()
    if not ctes:
        return body
    if body[:5].upper() == "WITH ":
        # The result's own common table expressions follow those it depends on.
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
