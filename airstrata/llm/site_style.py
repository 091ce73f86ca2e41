"""Extract the main text of web pages using a site style tree.

Based on Yi, Liu and Li, "Eliminating noisy information in web pages for data mining" (2003). The pages
of a host are merged into one tree whose nodes are element paths. A node is important if its presentation
and content vary across pages, as measured by entropy, and subtrees with no important node are pruned.
Entropy cannot identify reader comments or rotating ads as noise, and gives no signal for single-page
hosts, so importance is also weighted by markup hints.

The tree is stored as one row per node and built by partial aggregation. It is pruned once per distinct
*layout* (the set of nodes in a page), so no task ever holds all of a host's pages or its whole tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from airstrata.llm.arrays import rebatch_by_bytes
from airstrata.llm.frames import join_on_skewed_key, text_of, to_utf8_bytes
from airstrata.llm.page_outline import ARTICLE, FURNITURE, gist, parse_outline
from airstrata.operators.batches import register_pickle_by_value
from airstrata.operators.lookups import Lookup
from airstrata.operators.selection import first_per_key
from airstrata.workspace import materialize

register_pickle_by_value(__name__)

# The more styles a node has, the more weight shifts from its descendants to its own presentation.
_ATTENUATION = 0.9
# Pseudo-count of distinct pages, so that two or three similar pages are not mistaken for a template.
_PRIOR_PAGE_COUNT = 4
_CHUNK_BYTES = 2 * 1024 * 1024
_OUTLINE_SCHEMA = (
    "containers ARRAY<STRUCT<node: BIGINT, parent: INT, kind: INT, style: BIGINT>>, "
    "blocks ARRAY<STRUCT<container: INT, text: STRING, linked: INT>>, gist BIGINT"
)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined with newlines. A subtree is pruned if none of its nodes has an importance score (0 to 1) of at
    least ``threshold``. If that would leave nothing, only boilerplate identified by the markup is removed.

    Null or empty HTML gives an empty string. A page whose URL is null or has no host is treated as its
    own site. Every row is returned, and duplicate rows count as one page. Other columns are ignored, and
    empty input gives empty output.
    """
    outlines = _parse_outlines(pages)
    block_features = F.transform(
        "blocks",
        lambda block: F.struct(
            block["container"].alias("container"),
            F.xxhash64(block["text"]).alias("content"),
            F.length(block["text"]).alias("chars"),
            block["linked"].alias("linked"),
        ),
    )
    # Parsing twice is cheaper than storing or shuffling the texts.
    page_features = materialize(
        outlines.select("layout", "gist", "containers", block_features.alias("blocks"))
    )
    # Deduplicate pages, or a list unique to a widely copied article would be mistaken for a template.
    tree = build_style_tree(
        first_per_key(
            page_features, ["layout", "gist"], [F.xxhash64("containers", "blocks")]
        )
    )

    layout_nodes = page_features.select("layout", F.posexplode("containers"))
    layout_nodes = layout_nodes.select(
        "layout", "pos", "col.node", "col.parent", "col.kind"
    ).distinct()
    node = F.struct(
        "pos",
        "parent",
        "kind",
        "styles",
        "presentation",
        "content",
        "chars",
        "link_share",
    )
    # The join key is skewed because nodes near the root appear in every layout of their host.
    by_layout = join_on_skewed_key(layout_nodes, "node", lambda _: tree).groupBy(
        "layout"
    )
    layout_trees = by_layout.agg(F.sort_array(F.collect_list(node)).alias("nodes"))

    def build_masks(trees: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_container_mask(tree.as_py(), threshold) for tree in trees],
            pa.list_(pa.bool_()),
        )

    masks = Lookup.of(
        layout_trees.select(
            "layout", F.arrow_udf(build_masks, "array<boolean>")("nodes").alias("kept")
        )
    )
    main_blocks = F.filter("blocks", lambda block: F.col("kept")[block["container"]])
    text = F.array_join(main_blocks["text"], "\n")
    return masks.join(outlines, ["layout"], "left").select(
        "page_id", "url", text.alias("text")
    )


def build_style_tree(page_features: DataFrame) -> DataFrame:
    """Build the style trees of all sites, with one row of cross-page statistics per ``node``.

    ``presentation`` is the entropy of the node's styles. ``content`` is one minus the mean entropy of
    its own distinct text blocks across its pages. Both are normalized to a maximum of 1.
    """
    by_style = (
        page_features.select(F.inline("containers")).groupBy("node", "style").count()
    )
    page_count = F.sum("count")
    entropy = F.log(page_count) - F.sum(F.col("count") * F.log("count")) / page_count
    style_stats = by_style.groupBy("node").agg(
        page_count.alias("pages"),
        F.count("*").alias("styles"),
        F.when(page_count > 1, entropy / F.log(page_count))
        .otherwise(1.0)
        .alias("presentation"),
    )

    blocks = page_features.select(
        "containers.node", F.inline(F.array_distinct("blocks"))
    )
    by_block = blocks.groupBy(
        F.col("node")[F.col("container")].alias("node"), "content"
    ).agg(
        F.count("*").alias("count"),
        F.max("chars").alias("chars"),
        F.max("linked").alias("linked"),
    )
    content_stats = by_block.groupBy("node").agg(
        (F.sum(F.col("chars") * F.log("count")) / F.sum("chars")).alias("spread"),
        F.sum(F.col("chars") * F.col("count")).alias("all_chars"),
        (F.sum("linked") / F.sum("chars")).alias("link_share"),
    )
    metrics = {
        "content": 1 - F.col("spread") / F.log(F.col("pages") + _PRIOR_PAGE_COUNT),
        "chars": F.col("all_chars") / F.col("pages"),
    }
    return (
        style_stats.join(content_stats, "node", "left")
        .withColumns(metrics)
        .drop("spread", "all_chars")
        .fillna(0)
    )


def _site_key() -> Column:
    host = F.lower(
        F.regexp_extract(
            text_of("url"), r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
        )
    )
    return F.when(host != "", host).otherwise(
        F.xxhash64(text_of("html")).cast("string")
    )


def _parse_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page's HTML into ``containers`` and ``blocks``, and add its ``layout`` hash."""
    outline_schema = StructType.fromDDL(_OUTLINE_SCHEMA)
    arrow_type = to_arrow_type(outline_schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, "html", _CHUNK_BYTES):
            rows = []
            for site, html in zip(chunk["site"].to_pylist(), chunk["html"].to_pylist()):
                containers, blocks = parse_outline(
                    site, html.decode("utf-8-sig", errors="replace")
                )
                container_rows = [
                    (c.node, c.parent, c.kind, c.style) for c in containers
                ]
                rows.append((container_rows, blocks, gist(containers, blocks)))
            columns = [
                chunk["page_id"],
                chunk["url"],
                *pa.array(rows, arrow_type).flatten(),
            ]
            yield pa.record_batch(columns, ["page_id", "url", *arrow_type.names])

    raw = pages.select(
        "page_id", "url", _site_key().alias("site"), to_utf8_bytes("html").alias("html")
    )
    parsed = raw.mapInArrow(
        parse_batches, StructType([*raw.schema[:2], *outline_schema])
    )
    return parsed.withColumn("layout", F.xxhash64("containers.node", "containers.kind"))


def _compute_container_mask(nodes: list[dict], threshold: float) -> list[bool]:
    """Return whether to keep the text of each container in a layout. Parents must precede their children."""
    weights = _compute_markup_weights(nodes)
    node_scores = [weight * node["content"] for weight, node in zip(weights, nodes)]
    if max(node_scores) < threshold:
        return [weight >= threshold for weight in weights]

    # Accumulate each subtree's raw and importance-weighted character counts bottom-up.
    chars = [node["chars"] for node in nodes]
    weighted_chars = [score * size for score, size in zip(node_scores, chars)]
    subtree_scores = [0.0] * len(nodes)
    for i, node in reversed(list(enumerate(nodes))):
        mean_score = weighted_chars[i] / chars[i] if chars[i] else 0.0
        attenuation = (
            _ATTENUATION ** node["styles"] if chars[i] > node["chars"] else 1.0
        )
        subtree_scores[i] = attenuation * mean_score + (1 - attenuation) * node[
            "presentation"
        ] * (mean_score > 0)
        if i:
            chars[node["parent"]] += chars[i]
            weighted_chars[node["parent"]] += subtree_scores[i] * chars[i]
    # Keep recurring text, such as a fixed heading, if it is part of an important subtree with varied presentation.
    return [
        score >= threshold
        or (
            weight > 0
            and i > 0
            and min(subtree_score, node["presentation"]) >= threshold
        )
        for i, (node, weight, score, subtree_score) in enumerate(
            zip(nodes, weights, node_scores, subtree_scores)
        )
    ]


def _compute_markup_weights(nodes: list[dict]) -> list[float]:
    """Compute each node's weight from markup hints.

    Boilerplate (``FURNITURE``) gets 0. Other nodes get 1 inside an article and 0 outside it, or one
    minus their link density if none of them is in an article.
    """
    in_article, nearest_boilerplate = [False], [-1]
    for i, node in enumerate(nodes[1:], 1):
        in_article.append(node["kind"] == ARTICLE or in_article[node["parent"]])
        nearest_boilerplate.append(
            i if node["kind"] == FURNITURE else nearest_boilerplate[node["parent"]]
        )

    # Some sites wrap the whole page in apparent boilerplate, such as a form or an element named after a sidebar.
    ancestors_with_text = {
        nearest_boilerplate[i] for i, node in enumerate(nodes) if node["chars"]
    }
    wrapper = -1
    if wrapper not in ancestors_with_text:
        article_wrappers = [
            nearest_boilerplate[i]
            for i, node in enumerate(nodes)
            if node["kind"] == ARTICLE
        ]
        wrapper = article_wrappers[0] if article_wrappers else wrapper
    is_eligible = [ancestor == wrapper for ancestor in nearest_boilerplate]
    if any(eligible and inside for eligible, inside in zip(is_eligible, in_article)):
        return [
            float(eligible and inside)
            for eligible, inside in zip(is_eligible, in_article)
        ]
    return [
        eligible * (1 - node["link_share"])
        for eligible, node in zip(is_eligible, nodes)
    ]
