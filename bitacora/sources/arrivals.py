"""Split landed rows into batches by arrival time, to backfill incremental tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from bitacora.operators.columns import union_by_name

DEFAULT_NUM_BATCHES = 2


@dataclass(frozen=True)
class Period:
    """The arrival time interval ``(after, until]``. A bound of None leaves that end unbounded."""

    after: str | None
    until: str | None

    def rows_of(self, df: DataFrame, arrival_col: str = "loaded_at") -> DataFrame:
        """Return the rows that arrived within this period."""
        if self.after:
            df = df.filter(col(arrival_col) > lit(self.after).cast("timestamp_ntz"))
        if self.until:
            df = df.filter(col(arrival_col) <= lit(self.until).cast("timestamp_ntz"))
        return df


def compute_arrival_periods(
    tables: Iterable[DataFrame],
    num_batches: int = DEFAULT_NUM_BATCHES,
    arrival_col: str = "loaded_at",
) -> list[Period]:
    """Return consecutive arrival periods that cover all time and have approximately equal row counts."""
    boundaries = []
    if num_batches > 1:
        arrival_times = union_by_name(table.select(arrival_col) for table in tables)
        quantiles = percentile_approx(
            arrival_col, [i / num_batches for i in range(1, num_batches)], 100
        )
        boundaries = (
            arrival_times.select(quantiles.cast("array<string>")).first()[0] or []
        )
    return [
        Period(after, until)
        for after, until in zip([None, *boundaries], [*boundaries, None])
    ]
