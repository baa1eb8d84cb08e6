"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

Pages from the same host are merged into one tree, where elements with the same DOM path and ancestor layouts map to
one node. Template boilerplate has similar style and text on every page, so it gets a low entropy-based importance.
The tree is a table of nodes built with map-side partial aggregation, so no task ever holds an entire site.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.execution import (
    ROW_KEY,
    broadcast_if_small,
    materialize,
    row_key,
    sliced_udf,
)
from riskloom.llm.page_outline import PageOutline, ElementRole

# Elements below this importance are boilerplate, even if they score highest on their page.
MIN_IMPORTANCE = 0.05
# Importance multiplier for elements outside the article declared by the page's markup.
OUTSIDE_ARTICLE_WEIGHT = 0.4
# Siblings with the same label get separate nodes up to this limit; later ones are list items and share a node.
_DISTINCT_SIBLINGS = 8

_OBSERVATIONS = pa.list_(
    pa.struct({"node": pa.int64(), "feature": pa.int64(), "chars": pa.int64()})
)
_NUMBER = re.compile("[0-9]+")
_PHRASE_CHARS = range(12, 200)


def extract_main_text(
    pages: DataFrame, min_relative_importance: float = 0.5
) -> DataFrame:
    """Extract the main text from each (page_id, url, html) row and return (page_id, url, text).

    Each element takes the importance of its node in the host's style tree, penalized by link density and by markup
    that marks it as non-article content. Markup is the only signal for single-page hosts and for reader comments,
    which differ on every page. Subtrees scoring below `min_relative_importance` times the main element's importance
    are pruned. The remaining blocks are output one per line, with HTML entities decoded and whitespace collapsed.

    Null html yields empty text, and long pages are not truncated. A page whose url is null or has no host is scored
    independently. Each input row yields one output row, even with a null or duplicate page_id, but duplicate pages
    count only once in the tree. Other columns are ignored, and empty input yields empty output.
    """
    spark = pages.sparkSession
    keyed_pages = pages.select(
        "page_id",
        "url",
        F.col("html").cast("binary"),
        *row_key(F.col("page_id"), F.col("url"), F.col("html")),
    ).withColumn("site", _site_key(F.col("url"), F.col("row_hash")))
    features_udf = sliced_udf(
        spark,
        _extract_node_features,
        "array<struct<node: long, feature: long, chars: long>>",
    )
    outlines = materialize(
        keyed_pages.select(*ROW_KEY, features_udf("html", "site").alias("seen"))
    )

    tree = broadcast_if_small(materialize(_build_style_tree(outlines)))
    page_nodes = outlines.select(
        *ROW_KEY, F.explode(F.array_distinct("seen.node")).alias("node")
    ).join(tree, "node")
    weights_agg = F.collect_set(F.struct("node", "importance")).alias("weights")
    weights = materialize(page_nodes.groupBy(ROW_KEY).agg(weights_agg))
    prune_udf = sliced_udf(
        spark, partial(_prune_boilerplate, min_relative_importance), "string"
    )
    return keyed_pages.join(
        broadcast_if_small(weights, 48 + 32 * F.size("weights")), ROW_KEY, "left"
    ).select(
        "page_id",
        "url",
        prune_udf("html", "site", "weights.node", "weights.importance").alias("text"),
    )


def _site_key(url: Column, fallback: Column) -> Column:
    host = F.lower(
        F.regexp_extract(
            url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
        )
    )
    return F.when(host != "", F.xxhash64(host)).otherwise(fallback)


def _build_style_tree(outlines: DataFrame) -> DataFrame:
    """Compute the importance of each node shared by multiple pages. Single-page nodes implicitly have importance 1.

    Presentation importance is the entropy of the node's styles. Content importance is one minus the mean entropy of
    its text blocks' distribution across pages. Variation in either makes the node important. The logarithm base is
    the page count plus one, so small samples count as weaker evidence.
    """
    features = (
        outlines.select("seen", F.xxhash64("seen").alias("page"))
        .dropDuplicates(["page"])
        .select(F.inline("seen"))
        .groupBy("node", "feature")
        .agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"))
    )
    style_page_count = F.when(F.col("chars") == 0, F.col("pages"))
    page_count = F.sum(style_page_count)
    presentation = (
        F.ln(page_count) - F.sum(style_page_count * F.ln("pages")) / page_count
    ) / F.log1p(page_count)
    content = 1 - F.sum(F.col("chars") * F.ln("pages")) / F.sum("chars") / F.log1p(
        page_count
    )
    importance = (1 - (1 - presentation) * (1 - content)).alias("importance")
    return (
        features.groupBy("node")
        .agg(importance, page_count.alias("seen_on"))
        .filter("seen_on > 1")
    )


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _parse_page(source: bytes | None, site: int) -> tuple[PageOutline, list[int]]:
    """Parse a page and hash each element's parent node, parent layout, label and position into a node ID."""
    page = PageOutline((source or b"").decode(errors="replace"))
    layouts: defaultdict[int, Counter[str]] = defaultdict(Counter)
    positions = []
    for element in page.elements:
        layouts[element.parent][element.label] += 1
        positions.append(
            min(layouts[element.parent][element.label], _DISTINCT_SIBLINGS)
        )
    # Bare tags differ only by position, so their count is part of the layout. The count of named tags may vary.
    layout_hashes = {
        parent: _hash(
            repr(
                [
                    (label, " " in label or min(n, _DISTINCT_SIBLINGS))
                    for label, n in layout.items()
                ]
            )
        )
        for parent, layout in layouts.items()
    }
    nodes = [site]
    for element, position in zip(page.elements[1:], positions[1:]):
        nodes.append(
            _hash(
                f"{nodes[element.parent]} {layout_hashes[element.parent]} {element.label} {position}"
            )
        )
    return page, nodes


def _extract_node_features(sources: pa.Array, sites: pa.Array) -> pa.Array:
    """For each node with text, emit its distinct text blocks with their lengths, plus a zero-length style feature."""
    observations = []
    for page, nodes in map(_parse_page, sources.to_pylist(), sites.to_pylist()):
        styles = {
            node: _hash(",".join(element.style))
            for node, element in zip(nodes, page.elements)
            if element.chars
        }
        feature_lengths = {(node, ~style): 0 for node, style in styles.items()}
        for element, text in page.blocks:
            # Normalize numbers, because templates insert dates and counts into fixed phrases.
            feature_lengths[
                nodes[element],
                _hash(_NUMBER.sub("0", text) if len(text) in _PHRASE_CHARS else text),
            ] = len(text)
        observations.append(
            [(*feature, chars) for feature, chars in feature_lengths.items()]
        )
    return pa.array(observations, _OBSERVATIONS)


def _prune_boilerplate(min_relative: float, *columns: pa.Array) -> pa.Array:
    texts = []
    for source, site, scored_nodes, importances in zip(
        *(column.to_pylist() for column in columns)
    ):
        page, nodes = _parse_page(source, site)
        importance_by_node = dict(zip(scored_nodes or (), importances or ()))
        selected = _select_important_elements(
            page, [importance_by_node.get(node, 1.0) for node in nodes], min_relative
        )
        texts.append(
            "\n".join(text for element, text in page.blocks if element in selected)
        )
    return pa.array(texts, pa.string())


def _select_important_elements(
    page: PageOutline, node_importances: list[float], min_relative: float
) -> set[int]:
    elements = page.elements
    top_role = max(
        (element.role for element in elements if element.chars),
        default=ElementRole.UNDECLARED,
    )
    importance = [
        (
            0.0
            if element.role == ElementRole.FURNITURE or not element.chars
            else score
            * max(0, 1 - (element.link_chars / element.chars) ** 2)
            * (element.role == top_role or OUTSIDE_ARTICLE_WEIGHT)
        )
        for element, score in zip(elements, node_importances)
    ]
    weights = [score * element.chars for element, score in zip(elements, importance)]
    main_index = weights.index(max(weights))
    threshold = max(MIN_IMPORTANCE, min_relative * importance[main_index])

    # Subtree importance is a mean weighted by text length. Subtrees containing the main element are never pruned.
    chars = [
        element.chars * (element.role != ElementRole.FURNITURE) for element in elements
    ]
    main_path = {main_index}
    for index in range(len(elements) - 1, 0, -1):
        parent = elements[index].parent
        weights[parent], chars[parent] = (
            weights[parent] + weights[index],
            chars[parent] + chars[index],
        )
        if index in main_path:
            main_path.add(parent)
    reachable = set(main_path)
    for index, element in enumerate(elements):
        if element.parent in reachable and weights[index] >= threshold * chars[index]:
            reachable.add(index)
    return {index for index in reachable if importance[index] >= threshold}
