"""Assembly of the plain-SQL statements of the models.

Each model module keeps a SQL text of what it computes (ANSI-style SQL over the
landed tables by their entity names) beside its DataFrame code.  The texts are
independent restatements used by the test-suite to cross-check results on a
second engine.  ``with_models`` prefixes a final SELECT with the model CTEs
it needs, in dependency order.
"""

from __future__ import annotations

MODEL_SQL: dict[str, str] = {}
MODEL_DEPS: dict[str, list[str]] = {}


def register(name: str, body: str, deps: list[str] | None = None) -> str:
    MODEL_SQL[name] = body.strip()
    MODEL_DEPS[name] = deps or []
    return body


def _closure(names: list[str]) -> list[str]:
    out: list[str] = []

    def visit(n: str) -> None:
        for d in MODEL_DEPS.get(n, []):
            visit(d)
        if n not in out:
            out.append(n)

    for n in names:
        visit(n)
    return out


def with_models(final: str, *names: str) -> str:
    order = _closure(list(names))
    if not order:
        return final.strip()
    ctes = ",\n".join(f"{n} AS (\n{MODEL_SQL[n]}\n)" for n in order)
    return f"WITH {ctes}\n{final.strip()}"
