"""Extract the main text of HTML pages using gradient-boosted trees over DOM nodes.

The model predicts the log-odds that each element or text node contains main text, based on its subtree's density,
attribute keywords, depth and siblings. Decoding then selects the highest-scoring set of nodes in which every selected
node has a selected parent, so paragraphs inside a rejected sidebar are also excluded. Pages are never shuffled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from civiclake.llm.boosting import BoostedTrees, fit_boosted_trees
from civiclake.llm.dom import DomForest, Hint, NodeKind
from civiclake.llm.layouts import training_page
from civiclake.llm.spread import bounded_sample
from civiclake.llm.words import count_characters, text_udf

# Larger pages are downsampled to at most this many evenly spaced nodes for training.
MAX_TRAINING_NODES_PER_PAGE = 250
# The first text node after the title with at least this many characters is treated as the start of the article.
_LEAD_CHARACTERS = 60


def train_extractor(
    pages: DataFrame,
    max_pages: int = 500,
    n_layouts: int = 2_500,
    *,
    html: str = "html",
) -> BoostedTrees:
    """Train the model on up to `max_pages` rows sampled from `pages`, plus `n_layouts` synthetic pages.

    Labels come from elements with the `data-main-text` attribute, falling back to the `article` element if the page
    has exactly one. All other pages, including null ones, contribute no training examples.
    """
    generate_pages_udf = arrow_udf(_generate_training_pages, "string")
    synthetic_pages = pages.sparkSession.range(n_layouts).select(
        generate_pages_udf("id").alias("html")
    )
    sampled_pages = bounded_sample(
        pages.select(col(html).alias("html")), "html", max_pages
    )
    encoded = text_udf(_encode_training_examples, "binary")(col("html"))
    examples = sorted(
        synthetic_pages.union(sampled_pages).select(encoded).toArrow()[0].to_pylist()
    )
    matrix = np.frombuffer(b"".join(examples), np.float32).reshape(
        -1, 1 + compute_node_features(DomForest([""])).shape[1]
    )
    return fit_boosted_trees(np.ascontiguousarray(matrix[:, 1:]), matrix[:, 0])


def extract_main_text(
    pages: DataFrame, model: BoostedTrees | None = None, *, html: str = "html"
) -> DataFrame:
    """Add each page's article as `text`, with one line per block, HTML entities decoded and whitespace collapsed.

    Pages that are null, empty or have no article get an empty string. Nodes with a net score of zero are excluded.
    Duplicate rows get the same text, and empty input returns an empty DataFrame. If `model` is not provided, one is
    trained on `pages`.
    """
    classifier = model or train_extractor(pages, html=html)

    def extract_batch(documents: pa.Array) -> pa.Array:
        forest = DomForest(documents.to_pylist())
        return pa.array(
            forest.page_texts(
                decode(forest, classifier.log_odds(compute_node_features(forest)))
            ),
            pa.string(),
        )

    return pages.withColumn("text", text_udf(extract_batch, "string")(col(html)))


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total `log_odds`, subject to every selected node having a selected parent."""
    subtree_scores = log_odds.copy()
    for level in reversed(forest.levels):
        np.add.at(
            subtree_scores, forest.parent[level], np.maximum(subtree_scores[level], 0)
        )
    return forest.down(subtree_scores > 0, np.logical_and)


def compute_node_features(forest: DomForest) -> np.ndarray:
    """Return one feature row per node. Text nodes inherit their parent element's features and add block-level ones.

    Position features come from the nearest enclosing container, so paragraphs in the same container tend to be kept
    or dropped together.
    """
    nodes = np.arange(len(forest.text))
    parent = forest.parent
    root = forest.roots[forest.page]
    is_text = forest.kind == NodeKind.TEXT
    own_chars = np.array([len(text.strip()) for text in forest.text], np.float64)
    own_punctuation = count_characters(pa.array(forest.text, pa.string()), ".,;:!?")
    chars, link_chars, punctuation_chars, n_elements = (
        forest.up(values.astype(np.float64), np.add)
        for values in (own_chars, own_chars * forest.in_link, own_punctuation, ~is_text)
    )
    link_density = link_chars / np.maximum(chars, 1)
    page_chars = np.maximum(chars[root], 1)
    chars_before = np.cumsum(own_chars) - own_chars
    chars_before -= chars_before[root]

    # Ignore hints like "has-sidebar" on elements wrapping the title and much of the text: they don't describe content.
    contains_title = forest.up(forest.kind == NodeKind.TITLE, np.logical_or)
    is_wrapper = contains_title & (chars > 0.3 * page_chars)
    is_boilerplate = forest.down(
        forest.has(Hint.BOILERPLATE) & ~is_wrapper, np.logical_or
    )
    prose = own_chars * (1 - forest.in_link) * np.where(is_boilerplate, 0.01, 1)
    container, nearest_boilerplate, nearest_content = (
        forest.down(np.where(mask, nodes, root), np.maximum)
        for mask in (
            forest.kind <= NodeKind.CELL,
            forest.has(Hint.BOILERPLATE),
            forest.has(Hint.CONTENT),
        )
    )
    container_prose = np.bincount(container, prose, len(nodes))
    subtree_prose = forest.up(prose, np.add)

    element_features = [
        forest.kind,
        forest.kind[parent],
        forest.depth,
        forest.depth - forest.depth[container],
        chars,
        n_elements,
        n_elements[container],
        chars / np.maximum(n_elements, 1),
        link_density,
        link_density[parent],
        link_density[container],
        punctuation_chars / np.maximum(chars, 1),
        chars / page_chars,
        chars[container] / page_chars,
        chars_before[container] / page_chars,
        (page_chars - chars_before - chars)[container] / page_chars,
        subtree_prose[container] / np.maximum(subtree_prose[root], 1),
        subtree_prose[parent[container]] / np.maximum(subtree_prose[root], 1),
        container_prose[container]
        / np.maximum(forest.up(container_prose, np.maximum)[root], 1),
        is_boilerplate,
        forest.under(Hint.BOILERPLATE & ~Hint.FRAME),
        forest.under(Hint.ARTICLE),
        *(
            _region_membership(forest, forest.has(hint) & contains_title)
            for hint in (Hint.ARTICLE, Hint.CONTENT)
        ),
        forest.up(forest.has(Hint.CONTENT) & ~is_boilerplate, np.logical_or),
        np.sign(nearest_content - nearest_boilerplate),
        np.where(
            nearest_boilerplate > root,
            subtree_prose[nearest_boilerplate] / np.maximum(subtree_prose[root], 1e-3),
            2,
        ),
        *_sibling_features(forest, container, chars, link_density),
        *_landmark_features(forest, container, container_prose, prose),
    ]
    node_features = np.stack(element_features, axis=1, dtype=np.float32)[
        np.where(is_text, parent, nodes)
    ]
    block_chars, block_link_chars = (
        np.bincount(forest.block, own_chars * weight) for weight in (1, forest.in_link)
    )
    block_link_density = (block_link_chars / np.maximum(block_chars, 1))[forest.block]
    text_features = np.where(
        is_text, [block_chars[forest.block], block_link_density], -1
    )
    return np.hstack([node_features, text_features.T], dtype=np.float32)


def _region_membership(forest: DomForest, is_region: np.ndarray) -> np.ndarray:
    """Return 1 for nodes inside or containing a region, -1 for other nodes, and 0 on pages with no region."""
    has_region = forest.up(is_region, np.logical_or)
    return (
        np.where(has_region | forest.down(is_region, np.logical_or), 1, -1)
        * has_region[forest.roots][forest.page]
    )


def _sibling_features(
    forest: DomForest,
    container: np.ndarray,
    chars: np.ndarray,
    link_density: np.ndarray,
) -> list[np.ndarray]:
    parent = forest.parent
    nodes = np.arange(len(parent))
    next_sibling = np.where(forest.end < forest.end[parent], forest.end, -1)
    prev_sibling = np.full(len(nodes), -1)
    prev_sibling[next_sibling[next_sibling >= 0]] = nodes[next_sibling >= 0]
    n_siblings = np.bincount(parent, minlength=len(nodes))[parent]
    # Comments and teasers typically appear as many siblings with the same node kind and subtree size.
    signature = (
        parent << 24 | np.minimum(forest.end - nodes, 2**20 - 1) << 4 | forest.kind
    )
    _, signature_ids, signature_counts = np.unique(
        signature, return_inverse=True, return_counts=True
    )
    return [
        n_siblings,
        signature_counts[signature_ids][container],
        chars / np.maximum(chars[parent], 1),
        chars[parent] / n_siblings,
        np.bincount(parent, forest.kind == NodeKind.PARAGRAPH, len(nodes))[container],
        *(
            np.append(values, -1)[index]
            for index in (prev_sibling, next_sibling)
            for values in (chars, link_density)
        ),
    ]


def _landmark_features(
    forest: DomForest,
    container: np.ndarray,
    container_prose: np.ndarray,
    prose: np.ndarray,
) -> list[np.ndarray]:
    """Compute each node's position relative to the title, the lead text and the container with the most prose."""
    nodes = np.arange(len(container))

    def argmax_per_page(scores: np.ndarray) -> np.ndarray:
        return np.lexsort([-scores, forest.page])[forest.roots][forest.page]

    main_container = argmax_per_page(container_prose)
    # The title is the longest top-level heading before the main container ends, or else the first other heading.
    parent_kind = np.where(
        (prose > 0) & (nodes < forest.end[main_container]),
        forest.kind[forest.parent],
        NodeKind.BOX,
    )
    title_score = np.select(
        [parent_kind == NodeKind.TITLE, parent_kind == NodeKind.HEADING],
        [2 + prose / (prose + 100), 1],
    )
    title = argmax_per_page(title_score * np.where(prose >= 1, 3, 1))
    lead = argmax_per_page(np.minimum(prose, _LEAD_CHARACTERS) * (nodes > title))
    features = [forest.kind[forest.parent[title]]]
    for landmark in (title, lead, main_container):
        contains_landmark = (nodes <= landmark) & (landmark < forest.end)
        common_ancestor_depth = forest.down(
            np.where(contains_landmark, forest.depth, 0), np.maximum
        )[container]
        features += [
            np.where(contains_landmark, 0, np.sign(nodes - landmark))[container],
            forest.depth[container] - common_ancestor_depth,
            forest.depth[container]
            + forest.depth[container[landmark]]
            - 2 * common_ancestor_depth,
        ]
    # The intro element is the lowest common ancestor of the title and the lead.
    contains_intro = (
        nodes <= np.where(forest.depth[title] > 0, title, container[lead])
    ) & (lead < forest.end)
    intro = forest.up(np.where(contains_intro, nodes, 0), np.maximum)[forest.roots][
        forest.page
    ]
    return [*features, (intro <= nodes) & (nodes < forest.end[intro])]


def main_text_labels(forest: DomForest) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the nodes that contain main text and a mask of the pages that are labelled."""
    nodes = np.arange(len(forest.text))
    n_marked, n_articles = (
        np.bincount(forest.page, forest.has(hint))
        for hint in (Hint.MARKED, Hint.ARTICLE)
    )
    is_main = np.where(
        n_marked[forest.page] > 0, forest.has(Hint.MARKED), forest.has(Hint.ARTICLE)
    )
    is_aside = (
        forest.has(Hint.BOILERPLATE)
        & ~is_main
        & ~forest.up(forest.kind == NodeKind.TITLE, np.logical_or)
    )
    main, aside = (
        forest.down(np.where(mask, nodes, -1), np.maximum)
        for mask in (is_main, is_aside)
    )
    return forest.up((main > aside) & (forest.kind == NodeKind.TEXT), np.logical_or), (
        n_marked > 0
    ) | (n_articles == 1)


def _encode_training_examples(documents: pa.Array) -> pa.Array:
    """Serialise each page as a matrix of label and features per sampled node. Unlabelled pages yield empty bytes."""
    forest = DomForest(documents.to_pylist())
    labels, is_labelled = main_text_labels(forest)
    page_matrices = np.split(
        np.column_stack([labels, compute_node_features(forest)]), forest.roots[1:]
    )
    sampled = (
        rows[:: -(-len(rows) // MAX_TRAINING_NODES_PER_PAGE)] for rows in page_matrices
    )
    return pa.array(
        [
            rows.tobytes() if labelled else b""
            for rows, labelled in zip(sampled, is_labelled, strict=True)
        ]
    )


def _generate_training_pages(seeds: pa.Array) -> pa.Array:
    return pa.array(map(training_page, seeds.to_pylist()), pa.string())
