"""Split a source into loads that can be replayed in arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_arrival_year(raw_df: DataFrame) -> dict[int, DataFrame]:
    """Return one DataFrame per calendar year of `received_on`, oldest first."""
    years = sorted(
        year for (year,) in raw_df.select(F.year("received_on")).distinct().collect()
    )

    def is_received_in(year: int):
        start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
        return (F.col("received_on") >= start) & (
            F.col("received_on") < F.add_months(start, 12)
        )

    return {year: raw_df.filter(is_received_in(year)) for year in years}
