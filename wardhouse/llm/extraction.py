"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A classifier scores each block's log-odds of being content from its shape features and markup zone. These scores are
the capacities of the source and sink edges. Smoothness edges penalize assigning different labels to blocks that are
adjacent on the page or close in the DOM tree. As a result, a short line inside an article is kept, while a sentence
inside a menu is dropped.

The classifier is weakly supervised and needs no manual labels. It is trained on pages whose markup identifies
articles and menus, and generalizes to pages without such markup.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columns import first_match
from wardhouse.functions.hashing import uniform_hash
from wardhouse.llm.html_blocks import ARTICLE, BLOCK_TYPE, FURNITURE, MAIN, split_blocks
from wardhouse.llm.logistic import fit_logistic
from wardhouse.llm.min_cut import label_by_min_cut
from wardhouse.llm.steps import map_rows, pack_columns, unpack_columns

SAMPLE_PAGES = 2000
MAX_SAMPLE_BLOCKS = 100_000

# Initial weights, in `_shape_features` order: intercept, log length, link density, end punctuation, heading, paragraph.
PRIOR_WEIGHTS = (-4.5, 1.0, -5.0, 1.0, 1.5, 0.5)
_L2_PENALTY = 50.0

# In log-odds: the cap on a block's shape score, the bias per zone, and the costs of cutting an edge between blocks.
_SHAPE_SCORE_LIMIT = 4.0
_ZONE_LOG_ODDS = {MAIN: 2.0, ARTICLE: 9.0, FURNITURE: -20.0}
_NEIGHBOUR_COST = 0.5
_SIBLING_COST = 1.25
_COUSIN_COST = 0.25
_LOG_ODDS_SCALE = 100


def _shape_features(block: Column) -> list[Column]:
    length = F.length(block["text"])
    features = [
        F.lit(1),
        F.log(length),
        block["link_chars"] / length,
        F.right(block["text"], F.lit(2)).rlike("[.!?…。！？]"),
        block["tag"].isin("h1", "h2", "h3", "h4", "h5", "h6"),
        block["tag"].isin("p", "pre", "blockquote"),
    ]
    return [feature.cast("double") for feature in features]


def _with_blocks(df: DataFrame) -> DataFrame:
    return map_rows(
        df, ["html"], lambda html: (split_blocks(html),), f"blocks array<{BLOCK_TYPE}>"
    )


def train_block_classifier(
    pages: DataFrame,
    *,
    html_column: str = "html",
    sample_pages: int = SAMPLE_PAGES,
    max_blocks: int = MAX_SAMPLE_BLOCKS,
) -> list[float]:
    """Fit the weights for `extract_main_text` on a deterministic sample of about `sample_pages` pages.

    Trains on at most `max_blocks` blocks labelled by their markup zone. Returns the prior weights if there are none.
    """
    html_df = pages.select(F.col(html_column).alias("html"))
    sampled_html = html_df.filter(uniform_hash("html") * html_df.count() < sample_pages)
    block = F.col("block")
    blocks = _with_blocks(sampled_html).select(F.explode("blocks").alias("block"))
    train_df = (
        blocks.filter(block["zone"].isin(ARTICLE, FURNITURE))
        .orderBy(F.xxhash64(block))
        .limit(max_blocks)
    )
    columns = [(block["zone"] == ARTICLE).cast("double"), *_shape_features(block)]
    labels, *features = (
        column.to_numpy() for column in train_df.select(columns).toArrow().columns
    )
    return fit_logistic(np.column_stack(features), labels, PRIOR_WEIGHTS, _L2_PENALTY)


def _smoothness_edges(
    parents: Sequence[int], grandparents: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block's predecessor on the page, under the same parent, and under the same grandparent."""
    levels = [
        ([0] * len(parents), _NEIGHBOUR_COST),
        (parents, _SIBLING_COST),
        (grandparents, _COUSIN_COST),
    ]
    for ancestors, cost in levels:
        last_block: dict[int, int] = {}
        for block, ancestor in enumerate(ancestors):
            if ancestor in last_block:
                yield last_block[ancestor], block, round(cost * _LOG_ODDS_SCALE)
            last_block[ancestor] = block


def _label_blocks(
    preferences: list[int], parents: list[int], grandparents: list[int]
) -> tuple[list[bool]]:
    return (label_by_min_cut(preferences, _smoothness_edges(parents, grandparents)),)


def extract_main_text(
    pages: DataFrame, weights: Sequence[float], *, html_column: str = "html"
) -> DataFrame:
    """Replace each page's HTML with its main `text`, one line per block. Requires no shuffle.

    Pages are never truncated. Null, empty and all-boilerplate pages yield an empty string, and ties are resolved as
    boilerplate. Rows are processed independently, so duplicates and nulls in other columns are allowed. An existing
    `text` column is overwritten and all other columns are preserved. Empty input gives an empty result.
    """

    def score_block(block: Column) -> Column:
        shape_score = sum(
            weight * feature
            for weight, feature in zip(weights, _shape_features(block), strict=True)
        )
        zone_score = first_match(
            (
                (block["zone"] == zone, log_odds)
                for zone, log_odds in _ZONE_LOG_ODDS.items()
            ),
            0.0,
        )
        clipped_score = F.greatest(
            F.least(shape_score, F.lit(_SHAPE_SCORE_LIMIT)), F.lit(-_SHAPE_SCORE_LIMIT)
        )
        return F.rint((clipped_score + zone_score) * _LOG_ODDS_SCALE).cast("int")

    packed = pack_columns(pages, html=F.col(html_column)).withColumn(
        "row", F.col("row").withField(html_column, F.lit(""))
    )
    graph_columns = {
        "preferences": F.transform("blocks", score_block),
        "parents": F.col("blocks.parent"),
        "grandparents": F.col("blocks.grandparent"),
    }
    graphs = (
        _with_blocks(packed)
        .withColumns(graph_columns)
        .select("row", F.col("blocks.text").alias("texts"), *graph_columns)
    )
    labelled = map_rows(
        graphs, list(graph_columns), _label_blocks, "is_content array<boolean>"
    )
    content = F.zip_with(
        "texts", "is_content", lambda text, is_content: F.when(is_content, text)
    )
    return unpack_columns(labelled, text=F.array_join(content, "\n")).drop(html_column)
