"""Save and load centroids. A model is only a few lines, so it is written from the driver without a Spark job."""

from collections.abc import Mapping
from functools import reduce
from hashlib import sha256
from urllib.parse import quote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isoclime import schemas
from isoclime.operators.centroids import Centroids, collect_models
from isoclime.operators.grouping import latest_per_key
from isoclime.schemas import MEASURES, MONTHLY
from isoclime.session import create_small_dataframe
from isoclime.sources.folders import Folder
from isoclime.sources.keyed_text import (
    SIGNED_ID_PATTERN,
    UNSIGNED_ID_PATTERN,
    filter_by_kind,
    parse_centroid_lines,
)
from isoclime.sources.lines import (
    LINE_ORDER_COLUMNS,
    accepted,
    read_lines_with_position,
)

# File systems allow 255 bytes per name; this leaves room for a hash suffix that keeps truncated names unique.
_MAX_NAME_LENGTH = 160


def write_centroids(spark: SparkSession, centroids: Centroids, path: str) -> None:
    """Write one line per centroid to a new folder, in id order and at full precision."""
    lines = []
    for cluster_id, vector in zip(centroids.ids, centroids.vectors):
        serialised_measures = (
            ";".join(map(repr, values.tolist()))
            for values in np.split(vector, len(MEASURES))
        )
        lines.append(f"{cluster_id}\t{','.join(serialised_measures)}\n")
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    folder.write_file("part-00000.txt", "".join(lines))
    folder.mark_finished()


def parse_saved_centroids(
    lines: DataFrame, strict: bool = False, id_pattern: str = UNSIGNED_ID_PATTERN
) -> DataFrame:
    """Parse (line_id, model, kind, line) rows and deduplicate by model and cluster_id, keeping the last valid line."""
    valid = accepted(parse_centroid_lines(lines, id_pattern), strict)
    latest = latest_per_key(valid, ["model", "cluster_id"], ["line_id"])
    return latest.select("model", "cluster_id", "kind", *MEASURES)


def load_saved_models(
    lines: DataFrame, kind: str, strict: bool = False
) -> dict[str, Centroids]:
    """Return the centroids of the given kind, keyed by model name. Models with no valid lines are omitted."""
    return collect_models(
        parse_saved_centroids(filter_by_kind(lines, kind), strict), F.col("model")
    )


def read_model_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read (line_id, model, line) rows from each model's file or folder. `line_id` is only a sort key."""
    model_dfs = [
        read_lines_with_position(spark, path).select(
            F.struct(*LINE_ORDER_COLUMNS).alias("line_id"),
            F.lit(model).alias("model"),
            "line",
        )
        for model, path in paths.items()
    ]
    return (
        reduce(DataFrame.unionAll, model_dfs)
        if model_dfs
        else create_small_dataframe(spark, [], schemas.MODEL_LINE).drop("kind")
    )


def read_centroids(
    spark: SparkSession, path: str, kind: str = MONTHLY, strict: bool = False
) -> Centroids:
    """Load a single model from a file or folder, for assigning stations to clusters or initialising a fit."""
    lines = filter_by_kind(read_model_lines(spark, {path: path}), kind)
    models = collect_models(
        parse_saved_centroids(lines, strict, SIGNED_ID_PATTERN), F.col("model")
    )
    if not models:
        raise ValueError(f"no valid {kind} centroid in {path}")
    return models[path]


def model_folder(parent: Folder, model: str) -> Folder:
    """Return the model's folder under `parent`. The name is percent-encoded to prevent path traversal."""
    encoded_name = quote(model, safe="")
    if len(encoded_name) > _MAX_NAME_LENGTH:
        encoded_name = (
            f"{encoded_name[:_MAX_NAME_LENGTH]}-{sha256(model.encode()).hexdigest()}"
        )
    return parent / f"model-{encoded_name}"
