"""Main-text extraction from web pages using tag-path ratios (based on Wu et al., 2013 and 2016).

Text with the same role in a page shares a root-to-leaf tag path. Each path has four features: text length and
punctuation count, both in total and per node. Their geometric mean, penalized by link density, is its fused ratio.

Paths that differ only in their prose tags (`p`, `h2`, `ul > li`) form one *region*, and their ratios are summed.
Smoothing then propagates the best region's score through the tree: at full weight to its title and within its article,
and decaying with each layout box crossed. Blocks whose smoothed score reaches a fraction of the best are kept.

Paths through elements marked up as boilerplate (menus, ads, comments and so on) have a ratio of 0.
Unlabelled comment threads are detected structurally, as similar sibling boxes that each start with a byline.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.frames import sanitize_text, with_arrow_columns
from tallyhouse.llm.markup import HEADING_TAGS, LAYOUT_TAGS, Block, Element, parse_page

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_PATTERN = re.compile(
    r"\b(?:(?:advert|breadcrumb|comment|cookie|footer|menu|newsletter|promo|sidebar|sponsor|subscri|widget)\w*"
    r"|ad|adbox|ads|adsense|alert|alertdialog|aside|banner|bio|complementary|consent|contentinfo|copyright|dialog"
    r"|disclaimer|discussion|disqus|feedback|foot|gdpr|legal|login|masthead|modal|nav|navbar|navigation|notice"
    r"|notification|pager|pagination|popup|recommended|related|replies|reply|respond|responses|share|sharing|side"
    r"|signup|social|tags|teaser|toolbar|topbar|trending)\b"
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")

THRESHOLD = 0.2
# Score decay per layout box crossed, inside and outside the main container respectively.
INNER_DECAY, OUTER_DECAY = 0.5, 0.15
# Score multiplier, applied once if a region is marked up as content and once if it follows the page title.
LANDMARK_BOOST = 4.0
# Maximum byline length, and the score weight for sibling boxes that start with one and so look like comments.
LONGEST_BYLINE, THREAD_WEIGHT = 40, 0.1


def extract_main_text(pages_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add a `text` column with the content blocks of the full `html`, in document order and separated by blank lines.

    Pages, including duplicates, are processed independently with no shuffle. Malformed markup is parsed on a
    best-effort basis. Null, empty and boilerplate-only pages yield an empty string. Ties between regions go
    to the first. `threshold` is the minimum fraction of the best score required to keep a block.
    """
    return with_arrow_columns(
        pages_df,
        partial(_extract_batches, threshold=threshold),
        "text string",
        sanitize_text("html"),
    )


def _extract_batches(
    batches: Iterable[pa.Array], threshold: float
) -> Iterator[pa.Array]:
    for pages in batches:
        texts = pa.array(
            [extract_page_text(html, threshold) for html in pages.to_pylist()],
            pa.string(),
        )
        yield pa.StructArray.from_arrays([texts], ["text"])


@dataclass(slots=True)
class _ElementContext:
    """An element's tag path and the state it inherits from its ancestors."""

    path: int
    region: int
    box: Element
    depth: int = 0
    article: Element | None = None
    marked: bool = False
    furniture: bool = False
    in_thread: bool = False


def _is_boilerplate(
    element: Element,
    parent_context: _ElementContext,
    is_content: bool,
    has_landmark: bool,
    text_share: float,
) -> bool:
    """Return whether the markup identifies an element as boilerplate. A landmark is a title or the `main` element."""
    if element.tag in BOILERPLATE_TAGS:
        return True
    if element.tag == "form" or (
        element.tag not in HEADING_TAGS
        and BOILERPLATE_PATTERN.search(" ".join(element.names))
    ):
        # The article's wrapper may itself be a form, or be named after an adjacent sidebar.
        wraps_article = has_landmark and (is_content or text_share > 0.5)
        return not wraps_article and not (element.tag == "form" and text_share > 0.9)
    is_header = element.tag == "header" or (
        "header" in element.names and element.tag not in HEADING_TAGS
    )
    return (
        is_header
        and not parent_context.article
        and not (has_landmark and (parent_context.marked or is_content))
    )


def _find_comment_threads(elements: list[Element], blocks: list[Block]) -> set[Element]:
    """Find elements that start with a byline and have a sibling with the same tag and names that also does."""
    signatures = {
        element: (element.parent, element.tag, element.names)
        for element in elements
        if (
            element.tag in ("article", "div") or (element.tag == "li" and element.names)
        )
        and 2 <= element.stop - element.first <= 5
        and len(blocks[element.first].text) <= LONGEST_BYLINE
        and blocks[element.first].element.tag not in ("h1", "h2", "h3")
    }
    signature_counts = Counter(signatures.values())
    return {
        element
        for element, signature in signatures.items()
        if signature_counts[signature] > 1
    }


def _build_element_contexts(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, _ElementContext]:
    cumulative_length = [
        0,
        *accumulate(len(block.text) - block.linked for block in blocks),
    ]
    cumulative_titles = [0, *accumulate(block.element.tag == "h1" for block in blocks)]
    main_elements = [
        element
        for element in elements
        if element.tag == "main" and element.stop > element.first
    ][:1]
    comment_elements = _find_comment_threads(elements, blocks)
    element_contexts = {elements[0]: _ElementContext(0, 0, elements[0])}
    path_ids = {None: 0}
    for element in elements[1:]:
        parent_context = element_contexts[element.parent]
        tag = element.tag
        names = element.names
        # Unnamed layout boxes can only be distinguished by position.
        position = (
            element.first
            if tag in LAYOUT_TAGS and element.has_children and not names
            else None
        )
        path_id = path_ids.setdefault(
            (parent_context.path, tag, names, position), len(path_ids)
        )
        is_box = tag in LAYOUT_TAGS or (
            tag == "section" and not parent_context.article and bool(names)
        )
        is_content = tag in ("article", "main") or not CONTENT_WORDS.isdisjoint(names)
        has_landmark = cumulative_titles[element.stop] > cumulative_titles[
            element.first
        ] or any(map(element.holds, main_elements))
        text_share = (
            cumulative_length[element.stop] - cumulative_length[element.first]
        ) / max(1, cumulative_length[-1])
        element_contexts[element] = _ElementContext(
            path_id,
            path_id if is_box else parent_context.region,
            element if is_box else parent_context.box,
            parent_context.depth + is_box,
            element if tag == "article" else parent_context.article,
            parent_context.marked or is_content,
            parent_context.furniture
            or _is_boilerplate(
                element, parent_context, is_content, has_landmark, text_share
            ),
            parent_context.in_thread or element in comment_elements,
        )
    return element_contexts


def _compute_fused_ratios(
    blocks: list[Block], block_contexts: list[_ElementContext]
) -> dict[int, float]:
    """Compute the fused ratio of each tag path, excluding boilerplate and link lists."""
    totals = defaultdict(lambda: (0, 0, 0, 0))
    for block, context in zip(blocks, block_contexts):
        if not context.furniture:
            # Paragraphs and headings in an article count as plain text even if they consist entirely of a link.
            link_length = (
                0
                if context.article and block.element.tag in HEADING_TAGS | {"p"}
                else block.linked
            )
            block_stats = (
                1,
                len(block.text),
                link_length,
                len(PUNCTUATION.findall(block.text)),
            )
            totals[context.path] = tuple(
                map(sum, zip(totals[context.path], block_stats))
            )
    return {
        path_id: (
            length
            * (length / node_count)
            * (punct_count + 1)
            * ((punct_count + 1) / node_count)
        )
        ** 0.25
        * (1 - link_length / length)
        for path_id, (node_count, length, link_length, punct_count) in totals.items()
        if 3 * link_length < 2 * length
    }


def _find_container(
    region_contexts: list[_ElementContext],
    element_contexts: dict[Element, _ElementContext],
    title_context: _ElementContext,
) -> Element:
    """Return the region's enclosing article, or else the smallest box containing the region and any nearby title."""
    if region_contexts[0].article:
        return region_contexts[0].article
    box = region_contexts[0].box
    while not box.holds(region_contexts[-1].box):
        box = element_contexts[box.parent].box
    parent_box = element_contexts[box.parent].box if box.parent else box
    return (
        parent_box
        if parent_box.parent
        and not box.holds(title_context.box)
        and parent_box.holds(title_context.box)
        else box
    )


def _score_regions(
    candidate_indices: list[int],
    block_contexts: list[_ElementContext],
    ratios: dict[int, float],
) -> dict[int, float]:
    scores = defaultdict(float)
    for context in {
        block_contexts[idx].path: block_contexts[idx] for idx in candidate_indices
    }.values():
        weight = (LANDMARK_BOOST if context.marked else 1) * (
            THREAD_WEIGHT if context.in_thread else 1
        )
        scores[context.region] += weight * ratios[context.path]
    return scores


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks = parse_page(html)
    element_contexts = _build_element_contexts(elements, blocks)
    block_contexts = [element_contexts[block.element] for block in blocks]
    ratios = _compute_fused_ratios(blocks, block_contexts)
    candidate_indices = [
        idx
        for idx, context in enumerate(block_contexts)
        if context.path in ratios and not context.furniture
    ]
    if not candidate_indices:
        return ""

    scores = _score_regions(candidate_indices, block_contexts, ratios)
    adjacent_pairs = zip(
        candidate_indices, [*candidate_indices[1:], candidate_indices[-1]]
    )
    boosts = {
        block_contexts[next_idx].region: LANDMARK_BOOST
        for idx, next_idx in adjacent_pairs
        if blocks[idx].element.tag == "h1"
    }
    best_region = max(scores, key=lambda region: scores[region] * boosts.get(region, 1))
    core_indices = [
        idx for idx in candidate_indices if block_contexts[idx].region == best_region
    ]
    preceding_indices = candidate_indices[: candidate_indices.index(core_indices[0])]
    heading_indices = list(
        takewhile(
            lambda idx: blocks[idx].element.tag in HEADING_TAGS,
            reversed(preceding_indices),
        )
    )
    h1_indices = [
        idx
        for idx in [*preceding_indices, core_indices[0]]
        if blocks[idx].element.tag == "h1"
    ]
    title_idx = (h1_indices or heading_indices or core_indices[:1])[-1]
    container = _find_container(
        [block_contexts[idx] for idx in core_indices],
        element_contexts,
        block_contexts[title_idx],
    )
    start_idx = (
        title_idx
        if title_idx >= container.first or (h1_indices and title_idx in heading_indices)
        else core_indices[0]
    )

    def compute_smoothed_score(idx: int) -> float:
        context = block_contexts[idx]
        if context.region == best_region or idx == start_idx:
            return scores[best_region]
        if not container.first <= idx < container.stop:
            return scores[context.region] * OUTER_DECAY / boosts.get(best_region, 1)
        # Treat a text-only table cell or unnamed box as a paragraph rather than an extra nesting level.
        depth = context.depth - (
            not context.box.has_children
            and (context.box.tag in ("td", "th") or not context.box.names)
        )
        if context.article is container:
            is_trailing_content = idx > core_indices[-1] and (
                context.in_thread or depth > block_contexts[core_indices[0]].depth
            )
            propagation_weight = OUTER_DECAY if is_trailing_content else 1
        else:
            decay = INNER_DECAY if start_idx <= idx <= core_indices[-1] else OUTER_DECAY
            propagation_weight = decay ** (
                (depth if container.parent else context.depth)
                - element_contexts[container].depth
            )
        local_score = (
            0
            if context.in_thread
            else scores[context.region]
            * INNER_DECAY ** abs(depth - block_contexts[core_indices[0]].depth)
        )
        return max(scores[best_region] * propagation_weight, local_score)

    return "\n\n".join(
        blocks[idx].text
        for idx in candidate_indices
        if compute_smoothed_score(idx) >= threshold * scores[best_region]
    )
