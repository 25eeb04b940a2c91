"""Incremental corrections to the month-partitioned sales fact table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tillhouse.incremental.silver import latest_versions
from tillhouse.lake.silver import is_valid_sale
from tillhouse.lake.star import fact_sales, with_created_date
from tillhouse.lake.storage import monthly_fact
from tillhouse.schemas import FACT_KEY, FACT_SALES, LINE_KEY
from tillhouse.session import create_small_df
from tillhouse.sources.scratch import materialize


def refresh_fact(
    feed_df: DataFrame, fact_path: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Merge a feed into the fact table and report monthly row counts before and after.

    The latest record for each line item upserts its fact row, possibly into another month, or
    deletes it. Only changed partitions are rewritten, so a rerun modifies no files. The fact table
    does not track versions: pass all records since its last full build, or pass batches in order.
    """
    table = monthly_fact(feed_df.sparkSession, fact_path)
    table.recover()
    latest_df = materialize(latest_versions(feed_df))
    keys_df = latest_df.select(*LINE_KEY).toDF(*FACT_KEY)
    added_df = fact_sales(latest_df.where(is_valid_sale()))
    removed_df = table.rows().select(*FACT_SALES).join(keys_df, FACT_KEY, "left_semi")

    diff_df = (
        added_df.withColumn("growth", lit(1))
        .unionByName(removed_df.withColumn("growth", lit(-1)))
        .groupBy(*FACT_SALES)
        .agg(F.sum("growth").alias("growth"))
        .where(col("growth") != 0)
    )
    count_deltas = dict(
        map(tuple, diff_df.groupBy(table.partition_of).sum("growth").collect())
    )
    table.replace_keys(
        keys_df, with_created_date(added_df, loaded_at), count_deltas.keys()
    )

    totals_df = (
        table.read().groupBy(table.partition).agg(count("*"), F.sum("total_amount"))
    )
    totals_after = dict.fromkeys(count_deltas, (0, 0.0)) | {
        row[0]: row[1:] for row in totals_df.collect()
    }
    report_rows = [
        (
            month,
            row_count - count_deltas.get(month, 0),
            row_count,
            amount,
            month in count_deltas,
        )
        for month, (row_count, amount) in sorted(totals_after.items())
    ]
    schema = "month_id int, rows_before long, rows_after long, amount_after double, changed boolean"
    return create_small_df(feed_df.sparkSession, report_rows, schema)
