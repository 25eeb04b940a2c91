"""Star schema with a stable surrogate key for each customer and product version.

The plain dimensions have several rows per business key, so joining on that key fans out sales.
Here each fact row references the exact country, description and price of its invoice line.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, struct, xxhash64

from tillhouse.errors import LakeError
from tillhouse.lake.star import STAR_BUILDERS, fact_sales
from tillhouse.operators.joins import Lookup, lookup_join
from tillhouse.operators.ranking import add_running_totals
from tillhouse.schemas import DIM_CUSTOMER, DIM_PRODUCT, to_ddl
from tillhouse.session import run_concurrently, create_small_df
from tillhouse.settings import get_broadcast_threshold
from tillhouse.sources.files import count_glob_matches, read_state, update_state
from tillhouse.sources.tables import store, store_with_metrics

KEYED_FACT = [
    *("invoice_id", "stock_code", "customer_key", "product_key"),
    *("date_id", "quantity", "total_amount"),
]
# Dimension name -> (surrogate key, version schema, corresponding fact columns).
_DIMENSIONS = {
    "dim_customer": ("customer_key", DIM_CUSTOMER, ["customer_id", "Country"]),
    "dim_product": (
        "product_key",
        DIM_PRODUCT,
        ["stock_code", "Description", "unit_price"],
    ),
}
# The fact is far larger, so broadcast dimensions up to this measured size unless broadcasts are off.
_DIMENSION_BYTES = 32 * 2**20


@dataclass(frozen=True)
class SurrogateKeyDimension:
    """A dimension with immutable, gapless surrogate keys from 1 and one partition per load."""

    spark: SparkSession
    gold_path: str
    name: str

    def rows(self) -> DataFrame:
        """Return the surrogate key and attributes of every version from committed loads."""
        key_col, columns, _ = _DIMENSIONS[self.name]
        schema = to_ddl({key_col: "bigint", **columns})
        if not (max_key := self._count()):
            return create_small_df(self.spark, [], schema)
        loads_df = self.spark.read.schema(f"{schema}, first_key bigint").parquet(
            self._path
        )
        return loads_df.where(col("first_key") <= max_key).drop("first_key")

    def add(self, versions_df: DataFrame) -> None:
        """Append new versions with the next keys. An interrupted load is ignored and overwritten."""
        (key_col, columns, _), max_key = _DIMENSIONS[self.name], self._count()
        if count_glob_matches(self.spark, f"{self._path}/*.parquet"):
            raise LakeError(
                f"{self.gold_path} holds a plain star; choose another folder"
            )
        existing_df = self.rows().drop(key_col)
        new_df = (
            versions_df.select(*columns).to(existing_df.schema).subtract(existing_df)
        )
        numbered_df = add_running_totals(new_df, list(columns), {key_col: lit(1)})
        keyed_df = numbered_df.select((col(key_col) + max_key).alias(key_col), *columns)
        partition_path = f"{self._path}/first_key={max_key + 1}"
        _, metrics = store_with_metrics(keyed_df, partition_path, {"rows": count("*")})
        update_state(self.spark, f"{self._path}/_keys", count=max_key + metrics["rows"])

    @property
    def _path(self) -> str:
        return f"{self.gold_path}/{self.name}"

    def _count(self) -> int:
        return read_state(self.spark, f"{self._path}/_keys").get("count", 0)


def get_keyed_dimensions(
    spark: SparkSession, gold_path: str
) -> list[SurrogateKeyDimension]:
    """Return the surrogate-keyed customer and product dimensions."""
    return [SurrogateKeyDimension(spark, gold_path, name) for name in _DIMENSIONS]


def load_keyed_star(silver: DataFrame, gold_path: str) -> DataFrame:
    """Add new versions from stored silver to the dimensions, then overwrite and return the fact.

    Key lookups join on a hash of each version instead of its strings. The result is exact: every
    version is in the dimension, and on a hash collision the join falls back to the full attributes.
    """

    def load_dimension(dimension: SurrogateKeyDimension) -> tuple[Column, Lookup]:
        name, (key_col, columns, fact_cols) = (
            dimension.name,
            _DIMENSIONS[dimension.name],
        )
        dimension.add(STAR_BUILDERS[name](silver))
        dim_df = dimension.rows()
        # Struct equality is null-safe, so rows with a null country still match.
        dim_key = struct(*columns)
        fact_key = struct(*fact_cols).cast(f"struct<{to_ddl(columns)}>")
        if (
            dim_df.groupBy(_fingerprint(dim_key))
            .count()
            .where(col("count") > 1)
            .isEmpty()
        ):
            dim_key = _fingerprint(dim_key)
            fact_key = _fingerprint(fact_key)
        lookup_cols = [column for column in (key_col, *columns) if column in KEYED_FACT]
        return fact_key.alias(name), Lookup.of(
            dim_df.select(dim_key.alias(name), *lookup_cols)
        )

    dimensions = get_keyed_dimensions(silver.sparkSession, gold_path)
    results = run_concurrently(
        silver.sparkSession, *[partial(load_dimension, dim) for dim in dimensions]
    )
    join_keys, lookups = zip(*results)
    base_cols = ["invoice_id", "date_id", "quantity", "total_amount"]
    fact_df = fact_sales(silver, "Country", "Description").select(
        *base_cols, *join_keys
    )
    keyed_df = _star_join(fact_df, dict(zip(_DIMENSIONS, lookups)))
    return store(keyed_df.select(*KEYED_FACT), f"{gold_path}/fact_sales")


def read_denormalized_sales(spark: SparkSession, gold_path: str) -> DataFrame:
    """Return each stored fact row once, joined to its customer and product versions."""
    fact_df = spark.read.parquet(f"{gold_path}/fact_sales")
    customers_df, products_df = (
        dim.rows() for dim in get_keyed_dimensions(spark, gold_path)
    )
    customer_lookup = Lookup.of(customers_df).named(
        "customer_key", "customer_id", "country"
    )
    product_lookup = Lookup.of(products_df.drop("stock_code"))
    sales_df = _star_join(
        fact_df, {"customer_key": customer_lookup, "product_key": product_lookup}
    )
    return sales_df.select(
        *KEYED_FACT, "customer_id", "country", "description", "unit_price"
    )


def _fingerprint(version: Column) -> Column:
    return xxhash64(version)


def _star_join(fact: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Join each lookup on its key. Shuffle joins run first, while the rows are still narrow."""
    threshold = get_broadcast_threshold(fact.sparkSession)
    threshold = max(threshold, _DIMENSION_BYTES) if threshold > 0 else threshold
    broadcast_keys = [
        key for key, lookup in lookups.items() if lookup.size_in_bytes <= threshold
    ]
    joined_df = fact
    for key, lookup in lookups.items():
        if key not in broadcast_keys:
            joined_df = lookup_join(joined_df, lookup, [key], keys_from=fact)
    for key in broadcast_keys:
        joined_df = joined_df.join(broadcast(lookups[key].frame), key, "left")
    return joined_df
