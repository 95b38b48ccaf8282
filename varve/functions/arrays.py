"""Column expressions for the history arrays in snapshot tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extend(left: Column, right: Column) -> Column:
    """Concatenate two arrays, treating null as empty. The result is null only if both are null."""
    return F.coalesce(F.concat(left, right), left, right)


def map_to_dense_array(
    position_map: Column, length: Column, fill: int | None
) -> Column:
    """Convert a map keyed by 1-based position to a dense array, using ``fill`` for missing positions."""
    return F.transform(
        F.sequence(F.lit(1), length),
        lambda position: F.coalesce(
            F.try_element_at(position_map, position), F.lit(fill)
        ),
    )


def set_array_element(
    array: Column, position: int, value: Column, length: int, fill: int | None
) -> Column:
    """Set the element at 1-based ``position`` to ``value``, after padding the array to ``length`` with ``fill``.

    A null array is treated as empty and a null value as ``fill``. Writing by position instead of appending
    keeps loads idempotent.
    """
    padded = extend(array, F.array_repeat(F.lit(fill), length))
    return F.concat(
        F.slice(padded, 1, position - 1),
        F.array(F.coalesce(value, F.lit(fill))),
        F.slice(padded, position + 1, length - position),
    )


def first_non_null_position(array: Column | str) -> Column:
    """Return the 1-based position of the first non-null element, or null if there is none."""
    position = F.array_position(
        F.transform(array, lambda element: element.isNotNull()), True
    )
    return F.nullifzero(position).cast("int")


def array_to_csv(array: Column | str) -> Column:
    """Format an array as a comma-separated string for flat reports, e.g. ``null,3,null``."""
    column = F.col(array) if isinstance(array, str) else array
    return F.array_join(column.cast("array<string>"), ",", "null")
