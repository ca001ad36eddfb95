"""Product grouping and feature vector assembly."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract

from settlebook.distributed.joins import lookup_join
from settlebook.functions.text import quoted_col, or_null, strip
from settlebook.operators.lookups import COST_SKU_POSITION, filter_product_mappings

# Feature hashing keeps model size independent of the number of product groups. A few dozen groups rarely collide.
_NUM_HASHED_FEATURES = 512


def product_categories(landed_costs: DataFrame, fallback_costs: DataFrame) -> DataFrame:
    """Return the `category` of each `master_sku` in either cost sheet, or null if neither provides one."""

    def select_categories(sheet: DataFrame) -> DataFrame:
        sku = quoted_col(sheet.drop("row_seq").columns[COST_SKU_POSITION - 1])
        category = col("category") if "category" in sheet.columns else lit("")
        return sheet.select(
            strip(sku).alias("master_sku"), or_null(strip(category)).alias("category")
        )

    combined = select_categories(landed_costs).union(select_categories(fallback_costs))
    return combined.groupBy("master_sku").agg(F.max("category").alias("category"))


def product_group(product: Column | str) -> Column:
    """Return `category`, falling back to the SKU's alphabetic prefix, which usually indicates the product type."""
    return coalesce("category", regexp_extract(product, r"\A\p{L}*", 0))


def build_listings(sku_map: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the `master_sku` and `category` of each channel `sku` that is mapped to a product."""
    return lookup_join(
        filter_product_mappings(sku_map), categories, ["master_sku"]
    ).select("sku", "master_sku", "category")


def with_product(df: DataFrame, listings: DataFrame, keys_from: DataFrame) -> DataFrame:
    """Add `product` (the master SKU, falling back to the row's `sku`) and its `product_group`."""
    product = coalesce("master_sku", "sku")
    return lookup_join(df, listings, ["sku"], keys_from=keys_from).select(
        *df.columns,
        product.alias("product"),
        product_group(product).alias("product_group")
    )


def with_features(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a `features` vector built from non-null numeric columns and hashed categorical columns."""
    input_cols = list(numeric_cols)
    if categorical_cols:
        df = FeatureHasher(
            inputCols=list(categorical_cols),
            outputCol="_hashed",
            numFeatures=_NUM_HASHED_FEATURES,
        ).transform(df)
        input_cols.append("_hashed")
    return (
        VectorAssembler(inputCols=input_cols, outputCol="features")
        .transform(df)
        .drop("_hashed")
    )
