"""Cosine similarity between countries' category distributions."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dateline.operators.ranking import count_articles, top_per_group
from dateline.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

COUNTRIES_PER_BLOCK = 128
_RANKING_DECIMALS = 9


def similar_countries(
    articles: DataFrame, k: int, countries_per_block: int = COUNTRIES_PER_BLOCK
) -> DataFrame:
    """Return each country's ``k`` nearest neighbours by cosine similarity of category counts.

    The result is exact without materializing a row for every country pair. Countries are hashed
    into blocks, and each task multiplies two blocks as matrices and emits only the top ``k``
    matches per country.
    """
    counts = materialize(count_articles(articles, "country_code", "category"))
    n_countries = counts.select("country_code").distinct().count()
    n_blocks = max(1, math.ceil(n_countries / countries_per_block))

    block_id = F.pmod(F.hash("country_code"), F.lit(n_blocks))
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    queries = counts.select("*", block_id.alias("row"), all_block_ids.alias("column"))
    targets = counts.select("*", all_block_ids.alias("row"), block_id.alias("column"))
    tiles = queries.withColumn("seeks", F.lit(True)).union(
        targets.withColumn("seeks", F.lit(False))
    )

    def find_tile_matches(tile: pd.DataFrame) -> pd.DataFrame:
        return _top_k_matches(tile, k)

    candidates = tiles.groupBy("row", "column").applyInPandas(
        find_tile_matches,
        "country_code string, other_code string, similarity double, standing double",
    )
    top_matches = top_per_group(
        candidates, ["country_code"], [F.desc("standing"), "other_code"], k
    )
    return top_matches.select("country_code", "rank", "other_code", "similarity")


def _top_k_matches(tile: pd.DataFrame, k: int) -> pd.DataFrame:
    profiles = tile.pivot(
        index=["seeks", "country_code"], columns="category", values="n_articles"
    )
    profiles = profiles.sort_index()
    is_query = profiles.index.get_level_values("seeks").to_numpy(bool)
    codes = profiles.index.get_level_values("country_code").to_numpy()
    vectors = profiles.fillna(0).to_numpy(float)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    similarities = vectors[is_query] @ vectors[~is_query].T
    eligible = (similarities > 0) & (codes[is_query, None] != codes[~is_query])
    # Round so that floating-point noise does not break ties. The smaller country code ranks first.
    scores = np.where(eligible, similarities.round(_RANKING_DECIMALS), -1.0)
    ranks = np.argsort(np.argsort(-scores, axis=1, kind="stable"), axis=1)
    query_idx, target_idx = np.nonzero(eligible & (ranks < k))
    return pd.DataFrame(
        {
            "country_code": codes[is_query][query_idx],
            "other_code": codes[~is_query][target_idx],
            "similarity": similarities[query_idx, target_idx],
            "standing": scores[query_idx, target_idx],
        }
    )
