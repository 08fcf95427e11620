"""Deduplication of inspections and fuzzy matching of duplicate customer accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.text import folded_name
from sitewarden.operators.combining import duplicate_groups
from sitewarden.operators.components import connected_components
from sitewarden.operators.frames import explode_rows
from sitewarden.operators.salting import salted_join
from sitewarden.schema import INSPECTIONS, VISIT_COLUMNS
from sitewarden.sources.parquet import write_result, write_table
from sitewarden.sources.workspace import materialize

# Each name pattern is shuffled as a 128-bit digest in these two columns. Wildcard patterns are
# generated block by block to avoid rehashing all of a very long name for every character.
_DIGEST = ("high", "low")
_BLOCK_LENGTH = 512


def dedupe_inspections(inspections: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate inspections, keeping the lowest id per visit, and return the duplicate groups.

    Writes the deduplicated table as `inspections`, the dropped rows as `removed_inspections` with
    the id of the retained row, and the groups as `duplicate_groups`.
    """
    duplicate_visits = duplicate_groups(
        inspections, VISIT_COLUMNS, "inspection_id"
    ).select(F.col("lowest_id").alias("kept_inspection_id"), *VISIT_COLUMNS, "copies")
    groups = write_result(duplicate_visits, output_dir, "duplicate_groups")
    matched_rows = salted_join(
        inspections, groups.drop("copies"), VISIT_COLUMNS, match_nulls=True
    )
    duplicate_rows = matched_rows.where(
        F.col("inspection_id") != F.col("kept_inspection_id")
    )
    removed_rows = write_result(duplicate_rows, output_dir, "removed_inspections")
    write_table(
        inspections.join(removed_rows, "inspection_id", "left_anti"),
        output_dir,
        INSPECTIONS,
    )
    return groups


def cluster_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Cluster customer accounts with identical or nearly identical names.

    Two accounts match if they share a region and their normalized names are within edit distance
    1. Each cluster is a connected component of these matches, identified by its lowest customer
    id. Accounts whose name contains no letters or digits are excluded.
    """
    name_keys = ["region", "name"]
    accounts = customers.select(
        "customer_id", "region", folded_name("customer_name").alias("name")
    ).where(F.col("name") != "")
    names = materialize(
        accounts.groupBy(*name_keys).agg(
            F.min("customer_id").alias("node"), F.count("*").alias("accounts")
        )
    )
    components = materialize(connected_components(_build_one_edit_edges(names)))
    component_sizes = (
        names.join(components, "node")
        .groupBy("component")
        .agg(F.sum("accounts").alias("linked_accounts"))
    )
    components_with_sizes = salted_join(components, component_sizes, ["component"])
    clusters = names.join(components_with_sizes, "node", "left").select(
        *name_keys,
        F.coalesce("component", "node").alias("cluster_id"),
        F.coalesce("linked_accounts", "accounts").alias("cluster_size"),
    )
    return salted_join(accounts, clusters, name_keys, match_nulls=True).drop(*name_keys)


def _build_one_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges connecting names within edit distance 1, without pairwise comparisons.

    Each name is expanded into patterns by replacing one character with a wildcard or inserting
    one: 'ab' gives '*b', 'a*', '*ab', 'a*b' and 'ab*'. Two distinct names are one edit apart if
    and only if they share a pattern, so each is linked to the lowest node id with that pattern.
    Names sharing a pattern differ only at the wildcard, so the alphabet size bounds their number.
    """
    block_starts = F.sequence(F.lit(0), F.length("name"), F.lit(_BLOCK_LENGTH))
    blocks = names.withColumn("start", F.explode(block_starts)).select(
        "node",
        explode_rows(
            _pattern_block_columns(replaced=0), _pattern_block_columns(replaced=1)
        ),
    )
    text, offset = F.col("text"), F.col("at")
    max_offset = F.length(text) - F.col("replaced")
    offsets = F.explode(F.sequence(F.lit(0), max_offset))
    wildcard_positions = blocks.where(max_offset >= 0).withColumn("at", offsets)
    affixes = F.left(text, offset), F.substr(text, offset + F.col("replaced") + 1)
    patterns = wildcard_positions.select(
        "node", *[F.xxhash64(column, *affixes).alias(column) for column in _DIGEST]
    )
    min_node = F.min("node").over(Window.partitionBy(*_DIGEST))
    return patterns.select("node", min_node.alias("neighbour"))


def _pattern_block_columns(replaced: int) -> dict[str, Column]:
    """Build columns for the wildcard block's text and a digest of the region and remaining text."""
    start = F.col("start")
    length = _BLOCK_LENGTH - 1 + replaced
    hash_inputs = "region", F.left("name", start), F.substr("name", start + length + 1)
    return {
        "text": F.substr("name", start + 1, F.lit(length)),
        "replaced": F.lit(replaced),
        **{column: F.xxhash64(F.lit(column), *hash_inputs) for column in _DIGEST},
    }
