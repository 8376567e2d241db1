"""Builders for scalar and aggregate Spark SQL expressions.

Each builder takes SQL expression strings and returns one, for use in ``selectExpr``, ``where``
or ``spark.sql``. The expressions use only Spark built-ins and run in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as ``agg`` that do not accept SQL strings."""
    return [F.expr(expression) for expression in expressions]


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def select_with_pushdown_barrier(*named_expressions: str) -> str:
    """Select expensive columns behind a predicate pushdown barrier so that filters do not recompute them.

    Catalyst pushes a filter through a plain projection by inlining the projection's expressions, which
    would parse the same text repeatedly. Filters are not pushed below this single-row generator.
    """
    return f"inline(array(struct({', '.join(named_expressions)})))"
