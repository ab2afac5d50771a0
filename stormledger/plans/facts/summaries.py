"""Cost targets derived from the funding summaries."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, least, lit, log1p, zeroifnull

from stormledger.schemas import COST, HMGP, IHP, LOG_COST, LOG_PA_COST, PA, PA_COST
from stormledger.sources.tables import Sources


def with_cost_targets(summaries: DataFrame) -> DataFrame:
    """Add the public assistance cost, the total recovery cost and ln(1 + cost) of each.

    Null amounts are treated as 0. Housing and other-needs aid are already included in household
    aid and are not added again. The log is null for a cost of -1 or less, and the total is
    clamped to the finite range of a double.
    """
    total = zeroifnull(IHP) + zeroifnull(PA) + zeroifnull(HMGP)
    total = greatest(lit(-sys.float_info.max), least(lit(sys.float_info.max), total))
    costs = {PA_COST: zeroifnull(PA), COST: total}
    log_costs = {LOG_PA_COST: log1p(PA_COST), LOG_COST: log1p(COST)}
    return summaries.withColumns(costs).withColumns(log_costs)


def cost_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every funding summary with parsed amounts and the four cost targets."""
    return with_cost_targets(Sources.stored(spark, data_dir).summaries)
