"""Dense row numbers over a whole table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.components import stored

# ``monotonically_increasing_id`` keeps the row's place in its partition in this many bits.
PLACE_BITS = 33


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` with column ``name``: 0, 1, 2, ... in ascending order of the columns ``order``.

    The table is sorted over all tasks; a part's first number is the sum of the sizes of the parts
    before it. Only these sizes, one for each partition, are broadcast.
    """
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn(name, F.monotonically_increasing_id()), f"numbered-{name}")
    part = F.shiftright(name, PLACE_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = (placed.groupBy(part.alias("_part")).count()
             .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    return (placed.withColumn("_part", part).join(F.broadcast(first), "_part")
            .withColumn(name, F.col("_first") + F.col(name).bitwiseAND((1 << PLACE_BITS) - 1))
            .select(*df.columns, name))
