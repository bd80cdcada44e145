"""Column expressions and helpers for building them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

Expr = Column | str


def to_column(expr: Expr) -> Column:
    """Convert a SQL expression string to a Column; return a Column unchanged."""
    return F.expr(expr) if isinstance(expr, str) else expr


def alias_columns(**exprs: Expr) -> list[Column]:
    """Alias each column or SQL expression with its keyword, for ``select`` and ``agg``."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in exprs.items()
    ]


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Catalyst inlines ordinary expressions into every predicate it pushes down,
    but never pushes a filter below the generator that produces the filtered column.
    """
    return F.explode_outer(F.array(column))
