"""Exact set similarity search using prefix filtering, for LSH regions too large to enumerate all pairs.

With shingles sorted by ascending document frequency, two similar sets must share a shingle in their
prefixes, and the position of the first shared shingle bounds their overlap (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008). Documents that only quote the same passage
have disjoint prefixes, so they are never paired.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbgrid.operators.lookup import Lookup
from curbgrid.runtime import checkpoint


class PrefixIndex:
    """Inverted index from each shingle to the sets whose prefix contains it.

    An entry's ``reach`` is the maximum size of a similar set if this is their first shared shingle. A
    posting list's *hub* is the entry with the highest reach: among variants of a text, the least modified.
    """

    def __init__(self, sets_df: DataFrame, threshold_pct: int) -> None:
        """Index the ``shingles`` of each ``doc_id`` for a similarity threshold of ``threshold_pct``."""
        entries_df = checkpoint(_select_prefix_shingles(sets_df, threshold_pct))
        posting_stats_df = entries_df.groupBy("shingle").agg(
            F.expr("max(struct(reach, typicality, doc_id, size)) AS hub"),
            F.expr("min(size) AS smallest"),
            F.expr("count(*) AS members"),
        )
        eligible_df = Lookup.of(
            posting_stats_df.where("members > 1 AND smallest <= hub.reach")
        ).join(entries_df, ["shingle"], "smallest <= reach AND size <= hub.reach")
        self.entries = checkpoint(
            eligible_df.selectExpr(
                "shingle",
                "doc_id",
                "size",
                "reach",
                "hub.doc_id AS hub_id",
                "hub.size AS hub_size",
            )
        )

    def pairs_with_hubs(self) -> DataFrame:
        """Pair each ``doc_id`` with its candidate hubs as ``other_id``. These pairs connect most of a cluster."""
        candidates_df = self.entries.where("doc_id != hub_id AND hub_size <= reach")
        return candidates_df.selectExpr("doc_id", "hub_id AS other_id")

    def open_pairs(self, components: Lookup) -> DataFrame:
        """Return the remaining candidate pairs that are not yet connected in ``components``.

        In any unconnected pair, at least one set is outside the hub's component, so only those sets
        drive the join. A posting list that is already connected generates no pairs.
        """
        labelled_df = self.entries.where("doc_id != hub_id")
        for join_key, label_col in (("doc_id", "own"), ("hub_id", "home")):
            component_lookup = components.select(
                f"node AS {join_key}", f"component AS {label_col}"
            )
            labelled_df = component_lookup.join(
                labelled_df, [join_key], how="left", counted=self.entries
            )
            labelled_df = labelled_df.withColumn(
                label_col, F.coalesce(label_col, join_key)
            )
        unconnected_entries = Lookup.of(
            labelled_df.where("own != home").selectExpr(
                "shingle", "struct(doc_id, size, reach, own) AS stray"
            )
        )
        join_condition = "(own = home OR own < stray.own) AND size <= stray.reach AND stray.size <= reach"
        pairs_df = unconnected_entries.join(
            labelled_df, ["shingle"], join_condition, counted=self.entries
        )
        return pairs_df.selectExpr("doc_id", "stray.doc_id AS other_id").distinct()


def _select_prefix_shingles(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Select the least frequent shingles of each set, excluding those unique to that set."""
    shingles_df = sets_df.selectExpr(
        "doc_id", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
    )
    doc_frequencies = Lookup.of(
        shingles_df.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .where("holders > 1")
    )
    return (
        doc_frequencies.join(shingles_df, ["shingle"])
        .selectExpr(
            "*",
            "bigint(row_number() OVER (PARTITION BY doc_id ORDER BY holders DESC, shingle)) AS rest",
            "sum(holders) OVER (PARTITION BY doc_id) / size AS typicality",
        )
        .where(f"100 * rest >= {threshold_pct} * size")
        .selectExpr(
            "shingle",
            "doc_id",
            "size",
            "typicality",
            f"rest * {100 + threshold_pct} DIV {threshold_pct} - size AS reach",
        )
    )
