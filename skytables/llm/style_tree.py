"""Main-text extraction with site style trees (Yi, Liu and Li, "Eliminating noisy information in web pages
for data mining", 2003).

The pages of a host are merged into one tree, where each node represents the elements at the same layout
position. A node is important if its child layout (presentation) or its text (content) varies across
pages, both measured by entropy. Branches without an important node are boilerplate.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytables.llm.arrays import (
    lengths_to_offsets,
    find,
    slice_by_budget,
    to_list_array,
)
from skytables.llm.html_page import HEADINGS, PARAGRAPHS, PROSE, Page, parse_page
from skytables.llm.inputs import repartition_if_small
from skytables.llm.main_text import (
    extract_article_blocks,
    main_text,
    propagate_to_descendants,
)
from skytables.llm.words import as_bytes, make_text_udf
from skytables.plans.scratch import materialize
from skytables.plans.sizing import broadcast_limit_bytes
from skytables.plans.skew import lookup_join
from skytables.plans.stages import aliased_columns, quoted
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Fraction of its children's importance that a node with a single style inherits.
ATTENUATION = 0.9

# Outside articles and prose, text found on this many pages counts as fully repeated regardless of site size.
# This detects rotating notices and slogans.
_NOTICE_PAGE_THRESHOLD = 8
_ALL_PAGES = 2**62

_ROOT_PARENT_KEY = 0
_OBSERVATION_FIELDS = ("node", "parent", "depth", "value", "chars", "enough")
_PAGE_TYPE = f"struct<article long, observed array<struct<{', '.join(f'{name} long' for name in _OBSERVATION_FIELDS)}>>>"
_SCORED_NODE_SCHEMA = "host string, node long, parent long, depth long, chars long, weighted double, importance double"


def build_style_trees(
    pages: DataFrame,
    *,
    nodes_per_group: int = 50_000,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Build a materialized table of branch ``importance`` (0 to 1) with one row per ``host`` and ``node``.

    Uses all pages that have a host, deduplicated by article text (ignoring headings). Every node that appears
    on at least two pages is scored. ``nodes_per_group`` bounds task memory and does not affect the scores.
    Empty input produces no rows.
    """
    observations = (
        repartition_if_small(
            pages.select(
                _extract_host(url_col), F.col(quoted(html_col)).alias("html")
            ).filter("host != ''")
        )
        .select(
            "host",
            make_text_udf(_extract_batch_observations, _PAGE_TYPE)("html").alias(
                "page"
            ),
        )
        .groupBy("host", "page.article")
        .agg(F.min("page.observed").alias("observed"))
        .select("host", F.inline("observed"))
    )
    # Rows with chars = 0 are style observations (one per node per page). The rest are text observations.
    node_cols = ["host", "node", "parent", "depth"]
    value_counts = observations.groupBy(*node_cols, "value").agg(
        *aliased_columns(n="count(*)", chars="sum(chars)", enough="max(enough)")
    )
    agg_exprs = aliased_columns(
        n_pages="sum(if(chars = 0, n, 0))",
        n_styles="count_if(chars = 0)",
        style_logs="sum(if(chars = 0, n * ln(n), 0))",
        text_logs="sum(chars * ln(least(n, enough)))",
        enough="max(enough)",
        chars="sum(chars)",
    )
    entropies = aliased_columns(
        presentation="1 - style_logs / n_pages / ln(n_pages)",
        content="if(chars > 0, 1 - text_logs / chars / ln(least(n_pages, enough)), 0)",
    )
    shared_nodes = (
        value_counts.groupBy(*node_cols).agg(*agg_exprs).filter("n_pages > 1")
    )
    nodes = materialize(
        shared_nodes.select(*node_cols, "n_pages", "n_styles", "chars", *entropies)
    )
    return _score_trees(nodes, nodes_per_group)


def extract_main_text(
    pages: DataFrame,
    trees: DataFrame,
    *,
    min_importance: float = 0.4,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Replace each page's HTML with a ``text`` column containing its article, one block per line.

    Removes branches that score below ``min_importance`` in ``trees``, and those whose markup identifies them
    as menus, ads, forms or comments. Null or empty HTML produces empty text. A page without a tree (e.g. with
    a null URL) is pruned using markup only. All rows are kept, and any existing ``text`` column
    (case-insensitive) is overwritten. Pages are parsed whole, so a task needs a few times the page size in memory.
    """
    low_importance_nodes = trees.filter(F.col("importance") < min_importance).select(
        "host", "node"
    )
    passthrough_cols = [
        F.col(quoted(name))
        for name in pages.columns
        if name.lower() not in (html_col.lower(), "text")
    ]
    rows = pages.select(
        F.struct(*passthrough_cols).alias("row"),
        _extract_host(url_col),
        F.col(quoted(html_col)).alias("html"),
    )
    extract = (
        _extract_by_broadcast
        if 8 * low_importance_nodes.count()
        <= broadcast_limit_bytes(low_importance_nodes.sparkSession)
        else _extract_by_join
    )
    return extract(repartition_if_small(rows), low_importance_nodes)


def compute_node_keys(page: Page) -> list[int]:
    """Return the style tree node key for each element. Sibling paragraphs of the same kind share a key."""
    keys, sibling_counts = [_hash(b"body")], Counter()
    for element in page.elements[1:]:
        sibling_key = (element.parent, element.tag, element.name)
        keys.append(
            _hash(
                f"{keys[element.parent]} {element.tag} {element.name} {sibling_counts[sibling_key]}".encode()
            )
        )
        sibling_counts[sibling_key] += element.tag not in PARAGRAPHS
    return keys


def _extract_host(url_col: str) -> Column:
    host = F.regexp_extract(
        F.col(quoted(url_col)),
        r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)",
        1,
    )
    return F.coalesce(F.lower(host), F.lit("")).alias("host")


def _hash(value: bytes) -> int:
    return xxhash.xxh3_64_intdigest(value) >> 1


def _parse_pages(sources: pa.Array) -> Iterator[Page]:
    return (
        parse_page(source.as_py().decode(errors="replace"))
        for source in as_bytes(sources)
    )


def _extract_batch_observations(sources: pa.Array) -> pa.Array:
    article_hashes, rows, lengths = [], [], []
    for page in _parse_pages(sources):
        blocks = extract_article_blocks(page, [False] * len(page.elements))
        body_blocks = [
            block
            for block in blocks
            if page.elements[block.element].tag not in HEADINGS
        ] or blocks
        article_hashes.append(
            _hash("\n".join(block.text for block in body_blocks).encode())
        )
        rows += (observations := _extract_page_observations(page))
        lengths.append(len(observations))
    columns = np.array(rows, np.int64).reshape(-1, len(_OBSERVATION_FIELDS)).T
    observations = to_list_array(
        pa.StructArray.from_arrays(list(columns), _OBSERVATION_FIELDS),
        lengths_to_offsets(np.array(lengths, np.int64)),
    )
    return pa.StructArray.from_arrays(
        [pa.array(article_hashes, pa.int64()), observations], ["article", "observed"]
    )


def _extract_page_observations(page: Page) -> list[tuple[int, ...]]:
    """Return, for each node on the page, one style observation and one observation per distinct text.

    Digits outside articles and prose are ignored, since they represent dates and counters.
    """
    keys = compute_node_keys(page)
    in_article = propagate_to_descendants(
        page, [element.is_article for element in page.elements]
    )
    positions = {keys[0]: (keys[0], _ROOT_PARENT_KEY, 0)}
    children = defaultdict(list)
    char_counts = Counter()
    for key, element in zip(keys[1:], page.elements[1:]):
        parent = keys[element.parent]
        positions[key] = (key, parent, positions[parent][2] + 1)
        children[parent].append(f"{element.tag}.{element.name}")
    for block in page.blocks:
        is_content = (
            in_article[block.element] or page.elements[block.element].tag in PROSE
        )
        ignored_bytes, page_threshold = (
            (b"", _ALL_PAGES) if is_content else (b"0123456789", _NOTICE_PAGE_THRESHOLD)
        )
        char_counts[
            keys[block.element],
            _hash(block.text.encode().translate(None, ignored_bytes)),
            page_threshold,
        ] += len(block.text)
    styles = [
        (*position, ~_hash(" ".join(children[key]).encode()), 0, 1)
        for key, position in positions.items()
    ]
    return styles + [
        (*positions[key], text_hash, chars, page_threshold)
        for (key, text_hash, page_threshold), chars in char_counts.items()
    ]


def _score_trees(nodes: DataFrame, nodes_per_group: int) -> DataFrame:
    """Score all nodes bottom-up in depth bands, propagating each band's aggregates to its parent nodes.

    Narrow levels share a band, so deep nesting does not trigger a job per level. A level too wide for one
    group gets its own band and, since its nodes are independent, is partitioned across several groups.
    """
    levels = nodes.groupBy("host", "depth").count().groupBy("depth").agg(F.max("count"))
    depths, widths = np.array(sorted(levels.collect(), reverse=True) or [(0, 1)]).T
    agg_exprs = aliased_columns(
        chars_below="sum(chars)",
        weighted_below="sum(weighted)",
        best_below="max(importance)",
    )
    scored_bands = []
    for band in slice_by_budget(widths, nodes_per_group):
        min_depth = int(depths[band].min())
        max_depth = int(depths[band].max())
        band_nodes = nodes.filter(F.col("depth").between(min_depth, max_depth))
        if scored_bands:
            children = scored_bands[-1].filter(F.col("depth") == max_depth + 1)
            child_aggregates = children.groupBy(
                "host", F.col("parent").alias("node")
            ).agg(*agg_exprs)
            band_nodes = band_nodes.join(child_aggregates, ["host", "node"], "left")
        band_nodes = band_nodes.withColumn(
            "part", F.pmod("node", math.ceil(widths[band].sum() / nodes_per_group))
        )
        scored_bands.append(
            materialize(
                band_nodes.groupBy("host", "part").applyInArrow(
                    _score_branches, _SCORED_NODE_SCHEMA
                )
            )
        )
    return reduce(DataFrame.union, scored_bands).select("host", "node", "importance")


def _score_branches(band: pa.Table) -> pa.Table:
    """Score a group of one host's branches bottom-up, using the maximum composite importance in each.

    A node's composite importance blends its presentation score with the mean of its own content score and its
    children's composite importance, weighted by text length. More styles give presentation more weight.
    """
    child_chars = Counter()
    child_weighted_sums = Counter()
    max_child_importance = Counter()
    score_columns = defaultdict(list)
    band = band.sort_by([("depth", "descending"), ("node", "ascending")])
    for node in band.to_pylist():
        key, parent = node["node"], node["parent"]
        chars = (node.get("chars_below") or child_chars[key]) + node["chars"]
        weighted_sum = (node.get("weighted_below") or child_weighted_sums[key]) + node[
            "chars"
        ] * node["content"]
        weight = ATTENUATION ** node["n_styles"]
        composite = (1 - weight) * node["presentation"] + weight * weighted_sum / max(
            chars, 1
        )
        importance = float(
            max(
                node.get("best_below") or max_child_importance[key],
                composite,
                node["content"],
            )
        )
        max_child_importance[parent] = max(max_child_importance[parent], importance)
        child_chars[parent] += chars
        child_weighted_sums[parent] += chars * composite
        for name, value in (
            ("chars", chars),
            ("weighted", chars * composite),
            ("importance", importance),
        ):
            score_columns[name].append(value)
    return pa.table(
        {name: band[name] for name in ("host", "node", "parent", "depth")}
        | dict(score_columns)
    )


def _extract_by_broadcast(rows: DataFrame, low: DataFrame) -> DataFrame:
    """Extract text by broadcasting the low-importance nodes as 8-byte keys, which avoids shuffling pages."""
    keys = (
        low.select(F.xxhash64("host").bitwiseXOR(F.col("node")))
        .toArrow()
        .column(0)
        .to_numpy()
    )
    broadcast_keys = rows.sparkSession.sparkContext.broadcast(np.sort(keys))

    def extract(sources: pa.Array, host_hashes: pa.Array) -> pa.Array:
        texts = []
        for page, host_hash in zip(_parse_pages(sources), host_hashes.to_pylist()):
            is_low_importance = (
                find(
                    broadcast_keys.value,
                    np.array(compute_node_keys(page), np.int64) ^ host_hash,
                )
                >= 0
            )
            texts.append(
                main_text(
                    page, _flag_unimportant_elements(page, is_low_importance.tolist())
                )
            )
        return pa.array(texts, pa.string())

    return rows.select(
        "row.*",
        F.arrow_udf(extract, "string")("html", F.xxhash64("host")).alias("text"),
    )


def _extract_by_join(rows: DataFrame, low: DataFrame) -> DataFrame:
    """Extract text by joining each page to only its own low-importance nodes, so rows do not grow with tree size."""
    rows = rows.withColumn("page", F.xxhash64("html"))
    page_nodes = materialize(
        rows.select(
            "host",
            "page",
            make_text_udf(_list_node_keys, "array<long>")("html").alias("nodes"),
        )
    )
    matched_nodes = lookup_join(
        page_nodes.select("host", "page", F.explode("nodes").alias("node")),
        low,
        ["host", "node"],
    )
    matches_by_page = materialize(
        matched_nodes.groupBy("host", "page").agg(F.collect_set("node").alias("low"))
    )
    joined = lookup_join(rows, matches_by_page, ["host", "page"], "left")
    return joined.select(
        "row.*", F.arrow_udf(_extract_texts, "string")("html", "low").alias("text")
    )


def _list_node_keys(sources: pa.Array) -> pa.Array:
    return pa.array(
        [sorted(set(compute_node_keys(page))) for page in _parse_pages(sources)],
        pa.list_(pa.int64()),
    )


def _extract_texts(sources: pa.Array, low_nodes: pa.Array) -> pa.Array:
    texts = []
    for page, page_low_nodes in zip(_parse_pages(sources), low_nodes):
        low_importance_keys = set(page_low_nodes.as_py() or ())
        texts.append(
            main_text(
                page,
                _flag_unimportant_elements(
                    page,
                    [key in low_importance_keys for key in compute_node_keys(page)],
                ),
            )
        )
    return pa.array(texts, pa.string())


def _flag_unimportant_elements(page: Page, is_low_importance: list[bool]) -> list[bool]:
    """Flag elements in low-importance branches, unless they contain text at a node unique to this page."""
    has_content = [False] * len(is_low_importance)
    for block in page.blocks:
        has_content[block.element] = not is_low_importance[block.element]
    for index in range(len(is_low_importance) - 1, 0, -1):
        has_content[page.elements[index].parent] |= has_content[index]
    return [
        below_threshold and not contains_content
        for below_threshold, contains_content in zip(is_low_importance, has_content)
    ]
