"""Connected-component labelling for grid cells."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, shiftright

from hailwind.session import checkpoint_dataframe

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cell id packs the row and then the column into 31 bits each, offset to be positive.
_COORDINATE_BITS = 31
_COORDINATE_OFFSET = 2**30
_ROW_STRIDE = 2**_COORDINATE_BITS
# The cell itself and its neighbours to the right and in the next row; symmetry covers the rest.
_NEIGHBOUR_OFFSETS = (0, 1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def label_regions(
    cells_df: DataFrame, y_col: str, x_col: str, tile_bits: int = 7
) -> DataFrame:
    """Add ``region_y`` and ``region_x``: the minimum (y, x) in each cell's connected component.

    Cells must be distinct, and are connected if they share a side or corner (8-connectivity). Each
    task finds the components within a square tile of side ``2**tile_bits``. The much smaller graph
    of components that cross tile boundaries is then merged recursively with larger tiles, so the
    number of passes does not depend on a region's length or shape.
    """
    cell_id = (
        (col(y_col).cast("long") + _COORDINATE_OFFSET) * _ROW_STRIDE
        + col(x_col)
        + _COORDINATE_OFFSET
    )
    keyed_df = cells_df.withColumn("cell", cell_id)
    edges_df = keyed_df.select(
        "cell", explode(lit(list(_NEIGHBOUR_OFFSETS))).alias("step")
    ).select("cell", (col("cell") + col("step")).alias("other"))
    edges_df = edges_df.join(
        keyed_df.select(col("cell").alias("other")), "other", "semi"
    )
    root_row, root_column = _unpack_cell(col("root"))
    return keyed_df.join(
        _find_component_roots(edges_df, tile_bits, tile_bits), "cell"
    ).select(
        *cells_df.columns,
        (root_row - _COORDINATE_OFFSET).cast("int").alias("region_y"),
        (root_column - _COORDINATE_OFFSET).cast("int").alias("region_x"),
    )


def _find_component_roots(
    links: DataFrame, tile_bits: int, growth_bits: int
) -> DataFrame:
    """Map each cell in the edge list ``links`` to the minimum cell id in its component."""
    tile_coords = [
        shiftright(coord, min(tile_bits, _COORDINATE_BITS))
        for coord in _unpack_cell(col("cell"))
    ]
    components_df = (
        links.withColumns({"tile_row": tile_coords[0], "tile_column": tile_coords[1]})
        .groupBy("tile_row", "tile_column")
        .applyInPandas(_find_tile_components, "cell long, piece long")
    )
    # A boundary cell belongs to one local component for each tile that has an edge to it.
    min_component = F.min("piece").over(Window.partitionBy("cell"))
    components_df = checkpoint_dataframe(
        components_df.withColumn("root", min_component)
    )
    roots_df = components_df.select("cell", "root").distinct()
    boundary_edges_df = components_df.where("piece != root").selectExpr(
        "piece AS cell", "root AS other"
    )
    if boundary_edges_df.isEmpty():
        return roots_df
    merged_df = _find_component_roots(
        boundary_edges_df.distinct(), tile_bits + growth_bits, growth_bits
    )
    root_mapping_df = merged_df.selectExpr("cell AS root", "root AS merged_root")
    return roots_df.join(root_mapping_df, "root", "left").select(
        "cell", coalesce("merged_root", "root").alias("root")
    )


def _unpack_cell(cell_id: Column) -> tuple[Column, Column]:
    return shiftright(cell_id, _COORDINATE_BITS), cell_id % _ROW_STRIDE


def _find_tile_components(links: pd.DataFrame) -> pd.DataFrame:
    """Find a tile's components by union-find with path compression, rooted at the minimum id."""
    cell_ids, edges = np.unique(
        links[["cell", "other"]].to_numpy(), return_inverse=True
    )
    edges = edges.reshape(-1, 2)
    parent = np.arange(len(cell_ids))
    while (parent[edges[:, 0]] != parent[edges[:, 1]]).any():
        np.minimum.at(parent, parent[edges].max(axis=1), parent[edges].min(axis=1))
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pd.DataFrame({"cell": cell_ids, "piece": cell_ids[parent]})
