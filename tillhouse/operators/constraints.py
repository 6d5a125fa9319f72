"""Row-level constraints for warehouse tables, expressed as SQL predicates.

File storage does not enforce constraints, so cleaning, audits and loads all evaluate these shared definitions.
"""

from __future__ import annotations

from typing import NamedTuple

from tillhouse.schemas import INT, TableSpec


class Constraint(NamedTuple):
    """A named rule on one column, with a SQL predicate that is true for rows that violate it."""

    column: str
    rule: str
    broken_when: str


def limit_constraints(spec: TableSpec) -> list[Constraint]:
    """Return the table's maximum string length and 32-bit integer range constraints."""
    constraints = []
    for field in spec.business_fields:
        if field.max_length is not None:
            constraints.append(
                Constraint(
                    field.name,
                    "max_length",
                    f"length({field.name}) > {field.max_length}",
                )
            )
        if field.type == INT:
            out_of_range = f"{field.name} NOT BETWEEN {-(2**31)} AND {2**31 - 1}"
            constraints.append(Constraint(field.name, "int_range", out_of_range))
    return constraints


def not_null_constraints(spec: TableSpec) -> list[Constraint]:
    """Return a NOT NULL constraint for each required business column."""
    required_cols = (field.name for field in spec.business_fields if field.required)
    return [Constraint(name, "not_null", f"{name} IS NULL") for name in required_cols]


def over_limit(spec: TableSpec) -> str:
    """Return a SQL predicate that is true for rows that violate any length or range constraint."""
    return (
        "("
        + " OR ".join(constraint.broken_when for constraint in limit_constraints(spec))
        + ")"
    )
