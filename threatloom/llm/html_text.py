"""Extract the main text of web pages by classifying their text blocks.

Each page is parsed into a flat list of blocks. A decision tree classifies each block using the word
count and link density of the block and its two neighbours (Kohlschütter, Fankhauser and Nejdl,
"Boilerplate detection using shallow text features", WSDM 2010), plus the enclosing markup. Only
parsing runs in a Python UDF; feature extraction, tree evaluation and concatenation are column
expressions, and no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    exists,
    get,
    inline,
    isnotnull,
    lit,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from threatloom.functions.columns import evaluate_once
from threatloom.functions.text import null_to_empty
from threatloom.llm import decision_tree
from threatloom.llm.batches import slices_by_size
from threatloom.llm.decision_tree import Tree
from threatloom.llm.html_blocks import BlockParser
from threatloom.llm.html_examples import generate_example_pages
from threatloom.llm.text import sanitize_utf8
from threatloom.operators.frames import literal_frame

# Maximum number of labelled blocks used for training, sampled deterministically by hash.
MAX_TRAINING_BLOCKS = 50_000

_FLAG_FIELDS = dict.fromkeys(
    ("is_heading", "in_article", "in_header", "in_furniture"), pa.bool_()
)
_NUMERIC_FIELDS = {"words": pa.int32(), "link_density": pa.float64()}
_BLOCKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), **_NUMERIC_FIELDS, **_FLAG_FIELDS})
)
_BATCH_BYTES = 1 << 20


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each row of `pages` (page_id, url, html).

    Character references are decoded, whitespace within a block is collapsed to single spaces, and
    the blocks that `tree` classifies as content are joined with newlines. Long pages are never
    truncated, and malformed markup is tolerated. Null or empty pages, and pages without main text,
    yield an empty string. Duplicate pages and pages with a null id or URL each produce a row.
    Other columns are ignored.
    """
    content_blocks = F.filter(
        "blocks", lambda _, index: decision_tree.tree_to_column(tree, _features(index))
    )
    return _with_blocks(pages.select("page_id", "url", "html")).select(
        "page_id", "url", array_join(content_blocks["text"], "\n").alias("text")
    )


def label_blocks(pages: DataFrame) -> DataFrame:
    """Build a training set from pages with `html` and the expected `main_text`.

    Returns one row per block with its `text`, `features` and an `is_content` label, which is true
    if the block equals a line of the main text. Pages with a null `main_text` are unlabelled and
    are dropped.
    """
    labelled = pages.where(isnotnull("main_text")).select("html", "main_text")

    def build_example(block: Column, index: Column) -> Column:
        features = struct(
            *(value.alias(name) for name, value in _features(index).items())
        )
        is_content = array_contains("lines", block["text"])
        return struct(
            block["text"], features.alias("features"), is_content.alias("is_content")
        )

    lines = evaluate_once(split(null_to_empty(col("main_text")), "\n"))
    parsed_pages = _with_blocks(labelled).withColumn("lines", lines)
    return parsed_pages.select(inline(transform("blocks", build_example))).toDF(
        "text", "features", "is_content"
    )


def fit_block_tree(
    labelled: DataFrame,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    max_depth: int = 8,
    min_leaf: int = 5,
) -> Tree:
    """Fit a decision tree on at most `max_blocks` rows of `label_blocks` output.

    If the input is empty, the tree classifies every block as content.
    """
    sample = labelled.orderBy(xxhash64("text", "features"), "is_content").limit(
        max_blocks
    )
    table = sample.select("is_content", "features.*").toArrow()
    labels, *feature_columns = (column.to_numpy() for column in table.columns)
    feature_names = table.column_names[1:]
    return decision_tree.fit_tree(
        np.column_stack(feature_columns), labels, feature_names, max_depth, min_leaf
    )


def default_block_tree(spark: SparkSession) -> Tree:
    """Fit the default tree on synthetic pages, for callers without their own labelled data."""
    schema = StructType.fromDDL("html string, main_text string")
    return fit_block_tree(
        label_blocks(literal_frame(spark, generate_example_pages(), schema))
    )


def _with_blocks(pages: DataFrame) -> DataFrame:
    """Add `blocks` and `has_article`, which is true if any non-boilerplate block is in an article."""

    @arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def parse_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = BlockParser()
        for batch in batches:
            slices = slices_by_size(pc.binary_length(batch).to_numpy(), _BATCH_BYTES)
            parsed_chunks = (
                [parser.read(html) for html in batch[rows].to_pylist()]
                for rows in slices
            )
            arrays = [pa.array(chunk, _BLOCKS_TYPE) for chunk in parsed_chunks]
            yield pa.chunked_array(arrays, _BLOCKS_TYPE).combine_chunks()

    has_article = exists(
        "blocks", lambda block: block["in_article"] & ~block["in_furniture"]
    )
    return pages.withColumn("blocks", parse_blocks(sanitize_utf8("html"))).withColumn(
        "has_article", evaluate_once(has_article)
    )


def _features(index: Column) -> dict[str, Column]:
    """Build the feature columns for the block at `index`, using -1 for missing neighbours."""
    features = {
        f"{prefix}{field}": coalesce(get("blocks", index + offset)[field], lit(-1))
        for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1))
        for field in _NUMERIC_FIELDS
    }
    features |= {flag: get("blocks", index)[flag] for flag in _FLAG_FIELDS}
    features["has_article"] = col("has_article")
    return {name: value.cast("double") for name, value in features.items()}
