"""Data quality checks for manually maintained lookup sheets: invalid entries, missing mappings and costs, SKU renames."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    min_by,
    posexplode,
    struct,
    when,
)

from settlebook.distributed.graphs import connected_components, resolve_chain_ends
from settlebook.distributed.joins import lookup_join
from settlebook.distributed.similarity import find_fuzzy_matches
from settlebook.functions.dates import date_range_aggregates
from settlebook.functions.money import parse_cost, total, total_units
from settlebook.functions.rows import is_sale
from settlebook.functions.rules import is_shipping_sku
from settlebook.functions.text import strip
from settlebook.operators.lookups import (
    parse_cost_entries,
    get_keyed_mapping_entries,
    parse_mapping_entries,
    filter_product_mappings,
)
from settlebook.operators.sales import aggregate_master_sku_sales
from settlebook.schemas import TOTAL_COST_TYPE
from settlebook.storage.scratch import materialize


def find_lookup_issues(
    sku_mapping: DataFrame, landed_costs: DataFrame, fallback_costs: DataFrame
) -> DataFrame:
    """Return one row per sheet row and `issue`: `blank_key`, `duplicate_key`, `blank_value` or `invalid_cost`."""
    sheets = {
        "sku_mapping": parse_mapping_entries(sku_mapping),
        "landed_costs": parse_cost_entries(landed_costs),
        "fallback_costs": parse_cost_entries(fallback_costs),
    }
    labeled_sheets = (df.withColumn("sheet", lit(name)) for name, df in sheets.items())
    entries = reduce(DataFrame.union, labeled_sheets).toDF(
        "lookup_key", "cell_value", "row_seq", "sheet"
    )
    key_cols = ["sheet", "lookup_key"]
    key_stats = entries.groupBy(key_cols).agg(
        F.min("row_seq").alias("first_seq"), count("*").alias("entries")
    )
    duplicate_keys = key_stats.filter(col("entries") > 1)

    value = col("cell_value")
    is_invalid_cost = (col("sheet") != "sku_mapping") & parse_cost(value).isNull()
    keyed_row_issues = array(
        when(col("row_seq") > col("first_seq"), "duplicate_key"),
        when(value == "", "blank_value").when(is_invalid_cost, "invalid_cost"),
    )
    issues = when(col("lookup_key") == "", lit(["blank_key"])).otherwise(
        keyed_row_issues
    )
    return (
        lookup_join(entries, duplicate_keys, key_cols)
        .select(
            "sheet",
            "row_seq",
            explode(issues).alias("issue"),
            "lookup_key",
            "cell_value",
        )
        .filter(col("issue").isNotNull())
    )


def find_unmapped_skus(postings: DataFrame, sku_map: DataFrame) -> DataFrame:
    """Return sold SKUs that have a missing or blank master SKU, with their sales totals.

    `reason` is `blank_master`, `not_listed`, or `spelling` if the sheet's SKU differs only in case or padding.
    """
    sku_sales = (
        postings.filter(is_sale() & col("sku").isNotNull())
        .groupBy("country", "sku")
        .agg(
            count("*").alias("row_count"),
            total_units().alias("units"),
            total().alias("sales"),
            *date_range_aggregates()
        )
    )
    normalized_skus = sku_map.select(_normalize_sku("sku").alias("spelling")).distinct()
    reason = when(col("master_sku") == "", "blank_master").when(
        col("spelling").isNotNull(), "spelling"
    )
    return (
        sku_sales.join(sku_map, "sku", "left")
        .filter(col("master_sku").isNull() | (col("master_sku") == ""))
        .join(normalized_skus, _normalize_sku("sku") == col("spelling"), "left")
        .select(
            "country",
            "sku",
            reason.otherwise("not_listed").alias("reason"),
            *sku_sales.drop("country", "sku").columns
        )
    )


def _normalize_sku(col_name: str) -> Column:
    return lower(strip(col_name))


def suggest_mappings(ledger: DataFrame, sku_map: DataFrame) -> DataFrame:
    """Suggest the closest mapped SKU within edit distance 2 for each unmapped ledger SKU, ignoring case and padding.

    Ties are broken by ascending SKU. The suggestion is null if there is no match.
    """
    unmapped = (
        ledger.select("sku").dropna().distinct().join(sku_map, "sku", "left_anti")
    )
    unmapped = materialize(
        unmapped.withColumn("text", _normalize_sku("sku")), "unmapped"
    )
    candidates = (
        sku_map.filter(col("master_sku") != "")
        .groupBy(_normalize_sku("sku").alias("text"))
        .agg(
            F.min("sku").alias("similar_sku"),
            min_by("master_sku", "sku").alias("suggested_master_sku"),
        )
    )
    candidates = materialize(candidates, "candidates")
    # SKUs that match exactly after normalization already have distance 0, so they skip the fuzzy search.
    normalized_skus = unmapped.select("text").distinct()
    exact_matches = normalized_skus.join(candidates, "text", "left_semi").select(
        "text", "text", lit(0)
    )
    best_matches = (
        find_fuzzy_matches(
            normalized_skus.join(candidates, "text", "left_anti"),
            candidates.select("text"),
        )
        .union(exact_matches)
        .join(candidates.withColumnRenamed("text", "match"), "match")
        .groupBy(col("probe").alias("text"))
        .agg(
            F.min(struct("distance", "similar_sku", "suggested_master_sku")).alias(
                "best"
            )
        )
    )
    suggestions = unmapped.join(best_matches, "text", "left")
    return suggestions.select(
        "sku", "best.similar_sku", "best.suggested_master_sku", "best.distance"
    )


def find_missing_costs(
    postings: DataFrame, sku_map: DataFrame, costs: DataFrame
) -> DataFrame:
    """Return sold products that have no positive cost.

    `reason` is `no_cost`, `not_positive`, or `hidden_fallback` if an invalid landed cost overrides a valid
    fallback cost; `hidden_cost` is the total cost omitted from the import as a result.
    """
    sold_products = (
        aggregate_master_sku_sales(
            postings, filter_product_mappings(sku_map), by=["month_key"]
        )
        .groupBy("master_sku")
        .agg(F.sum("units").alias("units"), count("*").alias("months"))
    )
    has_valid_fallback = col("fallback_cost") > 0
    reason = when(col("product_cost").isNull(), "no_cost").when(
        has_valid_fallback, "hidden_fallback"
    )
    hidden_cost = (
        when(has_valid_fallback, col("fallback_cost") * col("units"))
        .cast(TOTAL_COST_TYPE)
        .alias("hidden_cost")
    )
    return (
        sold_products.join(costs, "master_sku", "left")
        .filter(col("product_cost").isNull() | (col("product_cost") <= 0))
        .select(
            "master_sku",
            reason.otherwise("not_positive").alias("reason"),
            "units",
            "months",
            hidden_cost,
        )
    )


def resolve_mapping_chains(sku_map: DataFrame) -> DataFrame:
    """Resolve each SKU to its `final_sku` by following renamed master SKUs transitively, and flag cycles."""
    has_successor = (col("master_sku") != "") & (col("master_sku") != col("sku"))
    chain_ends = resolve_chain_ends(
        sku_map.filter(has_successor).select("sku", "master_sku").toDF("node", "next")
    )
    return sku_map.join(
        chain_ends.withColumnRenamed("node", "sku"), "sku", "left"
    ).select(
        "sku",
        "master_sku",
        when(has_successor, col("end")).otherwise(col("sku")).alias("final_sku"),
        when(has_successor, col("hops")).otherwise(0).cast("int").alias("hops"),
        (has_successor & col("end").isNull()).alias("ends_in_loop"),
    )


def group_sku_families(sku_mapping: DataFrame) -> DataFrame:
    """Group SKUs into families, the connected components of the mapping sheet, including superseded rows.

    A family with a `master_count` above 1 has conflicting master SKUs. The shipping SKU is excluded from the graph.
    """
    edges = filter_product_mappings(get_keyed_mapping_entries(sku_mapping)).filter(
        ~is_shipping_sku("sku")
    )
    components = connected_components(
        edges.select("sku", "master_sku").toDF("left", "right")
    )
    nodes = (
        edges.select(posexplode(array("sku", "master_sku")).alias("is_master", "sku"))
        .groupBy("sku")
        .agg(F.max("is_master").alias("is_master"))
        .join(components.withColumnRenamed("node", "sku"), "sku", "left")
        .withColumn("component", coalesce("component", "sku"))
    )
    families = nodes.groupBy("component").agg(
        F.min("sku").alias("family"),
        count("*").alias("family_size"),
        F.sum("is_master").alias("master_count"),
    )
    return lookup_join(nodes, families, ["component"]).select(
        "sku", "family", "family_size", "master_count"
    )
