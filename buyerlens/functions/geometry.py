"""Vector arithmetic between feature columns and fitted model parameters.

The vectors are inlined as literals in generated code, so applying a model needs no join or Python
UDF. Long sums are built as SQL strings because one parse is far cheaper than hundreds of API calls.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    expr,
    isnan,
    transform,
    when,
)

# Inlining more terms than this would generate a method too large for the JVM to compile.
_MAX_INLINE_TERMS = 80


def squared_distances(
    columns: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return an array of squared Euclidean distances from the row's features to each centroid."""
    if len(centroids) * len(columns) > _MAX_INLINE_TERMS:
        centroids_sql = _sql_array(
            _sql_array(map(_sql_double_literal, centroid)) for centroid in centroids
        )
        return transform(
            expr(centroids_sql), lambda centroid: squared_distance_to(columns, centroid)
        )

    def build_distance_sql(centroid: Sequence[float]) -> str:
        pairs = zip(columns, centroid, strict=True)
        return " + ".join(
            f"pow({_quote_identifier(name)} - {_sql_double_literal(coord)}, 2)"
            for name, coord in pairs
        )

    return expr(_sql_array(map(build_distance_sql, centroids)))


def squared_distance_to(columns: Sequence[str], centroid: Column) -> Column:
    """Return the squared Euclidean distance from the row's features to a centroid array column."""
    terms = [F.pow(col(name) - centroid[i], 2) for i, name in enumerate(columns)]
    return sum(terms[1:], terms[0])


def affine(columns: Sequence[str], weights: Iterable[float], offset: float) -> Column:
    """Return the weighted sum of the columns plus an offset."""
    pairs = zip(columns, weights, strict=True)
    terms = [
        f"{_quote_identifier(name)} * {_sql_double_literal(weight)}"
        for name, weight in pairs
        if weight
    ]
    return expr(" + ".join([*terms, _sql_double_literal(offset)]))


def array_argmin(values: Column) -> Column:
    """Return the zero-based index of the array's minimum: the first on ties, null if all NaN."""
    min_value = array_min(values)
    return when(~isnan(min_value), array_position(values, min_value) - 1).cast("int")


def _sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_double_literal(number: float) -> str:
    return f"({float(number)!r}D)"
