"""Stratified sampling of report lines for auditing against source documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, shiftright, xxhash64

from tillbook.operators.joins import null_safe_join
from tillbook.operators.running import position, with_running_aggregates
from tillbook.sources.scratch import materialise

_STRATUM_KEY = ["location_code", "sourcing", "is_return"]
_BAND_BITS = 8


def draw_stratified_sample(
    facts: DataFrame, sampling_interval: int = 100, seed: int = 0
) -> DataFrame:
    """Sample one in ``sampling_interval`` rows of ``line_facts`` per stratum, rounding up.

    Strata are defined by store, sourcing type and return flag. Each line id is hashed with
    ``seed`` and the lowest hashes in each stratum are selected, so the sample doesn't depend on
    row order. Hashes are first counted in 256 range buckets; only the buckets needed to reach a
    stratum's sample size are ranked.
    """
    output_columns = ["customer_order_detail_id", *_STRATUM_KEY, "revenue", "cost"]
    line_hash = xxhash64("customer_order_detail_id", lit(seed))
    lines = materialise(facts.select(*output_columns), "lines").withColumns(
        {"lot": line_hash, "band": shiftright(line_hash, 64 - _BAND_BITS)}
    )
    stratum_window = Window.partitionBy(*_STRATUM_KEY)
    sample_size = ceil(col("group_lines") / sampling_interval)
    candidate_buckets = (
        lines.groupBy(*_STRATUM_KEY, "band")
        .count()
        .withColumns(
            {
                "group_lines": F.sum("count").over(stratum_window),
                "lines_before": F.sum("count").over(stratum_window.orderBy("band"))
                - col("count"),
            }
        )
        .filter(col("lines_before") < sample_size)
        .select(*_STRATUM_KEY, "band", "group_lines")
    )
    ranked_lines = with_running_aggregates(
        null_safe_join(lines, candidate_buckets, [*_STRATUM_KEY, "band"]),
        by=_STRATUM_KEY,
        order=["lot", "customer_order_detail_id"],
        place=position(),
    )
    return ranked_lines.filter(col("place") <= sample_size).select(
        *output_columns, "group_lines"
    )
