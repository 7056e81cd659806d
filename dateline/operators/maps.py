"""Map data: article points, one-degree grid cells, hotspots and the latest articles per place."""

from collections import defaultdict
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dateline.functions.places import (
    WORLD,
    MapView,
    in_bounding_box,
    get_latitude,
    get_longitude,
)
from dateline.operators.articles import with_valid_publish_time
from dateline.operators.ranking import (
    count_articles,
    last_per_key,
    most_frequent,
    top_per_group,
)
from dateline.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def points_in_view(articles: DataFrame, bbox: MapView) -> DataFrame:
    """Filter articles to a bounding box and add ``longitude`` and ``latitude``."""
    location = F.col("location")
    return articles.where(in_bounding_box(location, bbox)).withColumns(
        {"longitude": get_longitude(location), "latitude": get_latitude(location)}
    )


def aggregate_grid_cells(articles: DataFrame) -> DataFrame:
    """Compute the article count, centroid and top category for each one-degree grid cell."""
    by_category = (
        _with_grid_cell(articles)
        .groupBy("cell_x", "cell_y", "category")
        .agg(
            F.count("*").alias("n_articles"),
            F.sum("longitude").alias("longitudes"),
            F.sum("latitude").alias("latitudes"),
        )
    )
    return by_category.groupBy("cell_x", "cell_y").agg(
        F.sum("n_articles").alias("n_articles"),
        (F.sum("longitudes") / F.sum("n_articles")).alias("longitude"),
        (F.sum("latitudes") / F.sum("n_articles")).alias("latitude"),
        most_frequent("category").alias("top_category"),
    )


def find_hotspots(articles: DataFrame) -> DataFrame:
    """Group adjacent cells with at least the mean article count into hotspots.

    The grid is bounded at 361 by 181 cells regardless of input size. After the distributed count,
    a single-task flood fill finds the connected components, avoiding a shuffle per iteration.
    """
    cells = count_articles(_with_grid_cell(articles), "cell_x", "cell_y")
    dense_cells = cells.where(
        F.col("n_articles") >= cells.agg(F.avg("n_articles")).scalar()
    )
    labelled_cells = dense_cells.groupBy().applyInPandas(
        _label_hotspots,
        "cell_x int, cell_y int, n_articles bigint, hotspot_x int, hotspot_y int",
    )
    hotspot_window = Window.partitionBy("hotspot_x", "hotspot_y")
    return labelled_cells.withColumns(
        {
            "hotspot_cells": F.count("*").over(hotspot_window),
            "hotspot_articles": F.sum("n_articles").over(hotspot_window),
        }
    )


def latest_per_place(articles: DataFrame, k: int) -> DataFrame:
    """Return the latest ``k`` articles for each place, deduplicated by URL."""
    place_cols = ["country_code", "country_name"]
    order_cols = ["publish_date", "article_id"]
    output_cols = ["article_id", "publish_date", "title", "category", "source_url"]
    deduplicated = last_per_key(
        with_valid_publish_time(articles).select(*place_cols, *output_cols),
        [*place_cols, "source_url"],
        order_cols,
    )
    latest = top_per_group(
        deduplicated, place_cols, [F.desc(name) for name in order_cols], k
    )
    return latest.select(*place_cols, "rank", *output_cols)


def _with_grid_cell(articles: DataFrame) -> DataFrame:
    return points_in_view(articles, WORLD).withColumns(
        {
            "cell_x": F.floor("longitude").cast("int"),
            "cell_y": F.floor("latitude").cast("int"),
        }
    )


def _label_hotspots(cells: pd.DataFrame) -> pd.DataFrame:
    """Label each connected component with its smallest cell, wrapping at the antimeridian."""
    cells = cells.sort_values(["cell_x", "cell_y"])
    positions = list(zip(cells.cell_x, cells.cell_y))
    unvisited = defaultdict(list)
    for x, y in positions:
        unvisited[x % 360, y].append((x, y))

    labels = {}
    for seed in positions:
        frontier = [] if seed in labels else [seed]
        while frontier:
            x, y = frontier.pop()
            for dx, dy in product((-1, 0, 1), repeat=2):
                neighbours = unvisited.pop(((x + dx) % 360, y + dy), [])
                labels.update(dict.fromkeys(neighbours, seed))
                frontier += neighbours
    return cells.assign(
        hotspot_x=[labels[cell][0] for cell in positions],
        hotspot_y=[labels[cell][1] for cell in positions],
    )
