"""The datasets: each function builds one lazy Spark plan from the raw tables
(or from another plan's output) and returns a DataFrame.  Writing is left to
the caller or to :mod:`ringside.plans.build`.

Beside the plan modules lie ``<dataset>.sql`` files: DuckDB statements over
the raw tables (registered as views under their names) that state what a
dataset returns independently of the Spark plans.  The tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _uses(text: str) -> list[str]:
    """Datasets named on a leading ``-- uses: a, b`` line."""
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [n.strip() for n in line[len("-- uses:"):].split(",") if n.strip()]
    return []


def _resolve(name: str, texts: dict[str, str], order: list[str]) -> None:
    for dep in _uses(texts[name]):
        if dep not in order:
            _resolve(dep, texts, order)
    if name not in order:
        order.append(name)


def reference_sql() -> dict[str, str]:
    """Dataset name -> standalone DuckDB SQL, one per ``.sql`` file here.

    A file may build on other datasets by naming them on a ``-- uses:`` line;
    they are inlined as common table expressions under their own names.
    """
    texts = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    out = {}
    for name, text in texts.items():
        order: list[str] = []
        _resolve(name, texts, order)
        deps = order[:-1]
        if not deps:
            out[name] = text
            continue
        ctes = ",\n".join(f"{d} AS (\n{texts[d].strip()}\n)" for d in deps)
        out[name] = f"WITH {ctes}\nSELECT * FROM (\n{text.strip()}\n)"
    return out
