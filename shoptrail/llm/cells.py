"""Quantile bucketing: split an orderable column into ranges (cells) with roughly equal row counts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    from_json,
    get,
    lag,
    lit,
    struct,
    to_json,
    when,
)

from shoptrail.operators.ordered import with_running_total

# Use several cells per partition to reduce skew from hash partitioning.
_CELLS_PER_PARTITION = 8


@dataclass(frozen=True)
class QuantileCells:
    """A sorted constant array of non-empty cells, each with its inclusive upper bound (``top``) and ``level``."""

    table: Column
    size: int

    def index(self, value: Column) -> Column:
        """Find the index of the cell containing ``value`` by binary search. Nulls map to the first cell."""
        steps = lit([1 << bit for bit in reversed(range(self.size.bit_length()))]).cast(
            "array<int>"
        )

        def advance(low: Column, step: Column) -> Column:
            is_above = (low + step < self.size) & (
                get(self.table, low + step - 1)["top"] < value
            )
            return when(is_above, low + step).otherwise(low)

        return aggregate(steps, lit(0), advance)

    def level(self, value: Column) -> Column:
        """Return the quantile level of the cell containing ``value``."""
        return get(self.table, self.index(value))["level"]


def compute_quantile_cells(
    df: DataFrame, value: Column, num_levels: int
) -> QuantileCells:
    """Assign each distinct value a quantile level in ``[0, num_levels)`` based on its midpoint rank.

    Ranks are exact and computed over all rows. Only one value per level is collected to the driver.
    """
    counts = df.groupBy(value.alias("value")).count()
    ranked = with_running_total(counts, [], ["value"], col("count"), "through")
    total = ranked.agg(F.sum("count")).first()[0] or 1
    level = floor((col("through") - col("count") / 2) / total * num_levels).alias(
        "level"
    )
    upper_bounds = ranked.groupBy(level).agg(F.max("value").alias("top"))
    table = array_sort(collect_list(struct("level", "top")))
    table_json, size = upper_bounds.agg(to_json(table), count("*")).first()
    return QuantileCells(
        from_json(lit(table_json), upper_bounds.agg(table).schema[0].dataType), size
    )


def with_cyclic_lag(
    df: DataFrame, key: Column, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the previous row's ``value_col`` in ``key`` order; the first row wraps to the last.

    Full rows, however wide, are shuffled only once: they are partitioned by cell, and each cell's last row is
    replicated into the next cell.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = compute_quantile_cells(df, key, num_partitions * _CELLS_PER_PARTITION)
    keyed = df.select(struct("*").alias("row"), key.alias("key")).withColumn(
        "cell", cells.index(col("key"))
    )
    is_last_in_cell = col("key") == get(cells.table, "cell")["top"]
    replicated = keyed.withColumn(
        "lent", explode(when(is_last_in_cell, lit([0, 1])).otherwise(lit([0])))
    )
    bucketed = replicated.withColumn(
        "cell", (col("cell") + col("lent")) % max(cells.size, 1)
    )
    cell_window = Window.partitionBy("cell").orderBy(desc("lent"), "key")
    # Lag the whole row: extracting the value before the window would shuffle a second copy of it.
    lagged = bucketed.withColumn("before", lag("row").over(cell_window)).filter(
        col("lent") == 0
    )
    return lagged.select(
        col("row").withField(output_col, col("before")[value_col]).alias("row")
    ).select("row.*")
