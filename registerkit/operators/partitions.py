"""How many partitions a table's rows need, so that no task's memory grows with the table."""

from __future__ import annotations

# Register rows that one task sorts: about 150 MB in memory.
ROWS_PER_TASK = 250_000


def row_partitions(rows: int) -> int:
    """The least number of partitions that leaves at most ``ROWS_PER_TASK`` rows to each, if dealt evenly."""
    return max(1, -(-rows // ROWS_PER_TASK))
