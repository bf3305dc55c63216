"""Explain clusters with a shallow decision tree whose rules can be applied by hand.

Each tree level takes one scan, which builds per-cluster histograms of station counts between
candidate thresholds. The thresholds come from a sample, but splits are evaluated on all stations.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.functions.vectors import as_matrix
from isoclime.operators.grouping import BatchAggregator
from isoclime.operators.starts import bounded_sample
from isoclime.schemas import FEATURE_NAMES
from isoclime.session import materialise

MAX_TREE_DEPTH = 3
MAX_THRESHOLDS = 512


class Condition(NamedTuple):
    feature: int
    threshold: float
    above: bool

    def holds(self, features: np.ndarray | Column) -> np.ndarray | Column:
        return (features[self.feature] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{FEATURE_NAMES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


def explain_clusters(
    labelled_df: DataFrame, cluster_ids: Sequence[int], max_depth: int = MAX_TREE_DEPTH
) -> tuple[DataFrame, DataFrame]:
    """Fit a tree to monthly (station, features, cluster_id) by minimising Gini impurity, and return two DataFrames.

    The first has (station, cluster_id, rule, rule_cluster) per station, where rule_cluster is the most
    frequent cluster for the rule, with ties broken by lowest ID. The second has (rule, rule_cluster,
    stations, misplaced) per rule. `cluster_ids` must list every ID in the input, in ascending order.
    """
    labelled_df = materialise(labelled_df.select("station", "features", "cluster_id"))
    rule_exprs = (
        F.when(
            _matches_rule(rule, F.col("features"), F.lit(True)),
            " AND ".join(map(str, rule)),
        )
        for rule in _grow_tree(labelled_df, cluster_ids, max_depth)
    )
    station_rules = labelled_df.select(
        "station", "cluster_id", F.coalesce(*rule_exprs).alias("rule")
    )
    by_rule = station_rules.groupBy("rule", "cluster_id").count().groupBy("rule")
    rule_stats = materialise(
        by_rule.agg(
            F.min_by("cluster_id", F.struct(-F.col("count"), "cluster_id")).alias(
                "rule_cluster"
            ),
            F.sum("count").alias("stations"),
            (F.sum("count") - F.max("count")).alias("misplaced"),
        )
    )
    # The broadcast table is small: one row per leaf.
    predictions = station_rules.join(F.broadcast(rule_stats), "rule").select(
        *station_rules.columns, "rule_cluster"
    )
    return predictions, rule_stats


def _matches_rule(
    rule: Rule, features: np.ndarray | Column, initial_mask: np.ndarray | Column
) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(features) for condition in rule), initial_mask)


def _grow_tree(
    labelled_df: DataFrame, cluster_ids: Sequence[int], max_depth: int
) -> list[Rule]:
    rules, row_count = [()], labelled_df.count()
    if not row_count:
        return rules
    thresholds = np.sort(
        as_matrix(
            bounded_sample(labelled_df, "station", row_count, MAX_THRESHOLDS, "rules")[
                "features"
            ]
        ).T
    )
    aggregator = BatchAggregator(labelled_df.select("features", "cluster_id"))
    for _ in range(max_depth):
        histograms = _compute_histograms(aggregator, rules, thresholds, cluster_ids)
        rules = [
            leaf
            for rule, counts in zip(rules, histograms)
            for leaf in _split_rule(rule, counts, thresholds)
        ]
    return rules


def _compute_histograms(
    aggregator: BatchAggregator,
    rules: list[Rule],
    thresholds: np.ndarray,
    cluster_ids: Sequence[int],
) -> np.ndarray:
    """Count stations by rule, feature, bin (the first threshold at or above the value) and cluster."""
    shape = len(rules), len(thresholds), thresholds.shape[1] + 1, len(cluster_ids)

    def compute_batch_counts(batch: pa.RecordBatch) -> np.ndarray:
        features = as_matrix(batch["features"]).T
        counts = np.zeros(shape)
        rule_masks = [
            _matches_rule(rule, features, np.ones(len(batch), bool)) for rule in rules
        ]
        leaf_indices = np.argmax(rule_masks, axis=0)
        cluster_indices = np.searchsorted(cluster_ids, batch["cluster_id"])
        for feature, values in enumerate(features):
            np.add.at(
                counts,
                (
                    leaf_indices,
                    feature,
                    np.searchsorted(thresholds[feature], values),
                    cluster_indices,
                ),
                1,
            )
        return counts

    return aggregator.sum(compute_batch_counts, shape)


def _split_rule(rule: Rule, counts: np.ndarray, thresholds: np.ndarray) -> list[Rule]:
    """Return the two child rules minimising size-weighted impurity, or the rule itself if it is pure or unsplittable."""
    parent_counts = counts[0].sum(axis=0)
    left_counts = counts.cumsum(axis=1)[:, :-1]
    child_counts = np.stack([left_counts, parent_counts - left_counts])
    child_sizes = child_counts.sum(axis=-1)
    purity = (np.square(child_counts).sum(axis=-1) / np.maximum(child_sizes, 1)).sum(
        axis=0
    ) * child_sizes.all(axis=0)
    if np.count_nonzero(parent_counts) < 2 or not purity.any():
        return [rule]
    feature, threshold_index = np.unravel_index(purity.argmax(), purity.shape)
    return [
        (
            *rule,
            Condition(int(feature), float(thresholds[feature, threshold_index]), above),
        )
        for above in (False, True)
    ]
