"""Column-name standardisation."""

from __future__ import annotations


def camel_case(name: str) -> str:
    """Split on '_', keep the first part, capitalise the others ('price_USD' -> 'priceUsd').

    Empty parts add nothing, so 'a__b' gives 'aB' and '_x' gives 'X'.
    """
    first, *rest = name.split("_")
    return first + "".join(p[:1].upper() + p[1:].lower() for p in rest)


def camel_case_names(names: list[str]) -> list[str]:
    """camelCase every name; two names that collide raise ValueError."""
    out = [camel_case(n) for n in names]
    seen: dict[str, str] = {}
    for src, dst in zip(names, out):
        if dst in seen:
            raise ValueError(f"columns {seen[dst]!r} and {src!r} both map to {dst!r}")
        seen[dst] = src
    return out
