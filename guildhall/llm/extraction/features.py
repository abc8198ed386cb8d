"""Per-node features derived from a page's markup, text and layout."""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

from guildhall.llm.extraction.dom import Page
from guildhall.llm.extraction.markup import HEADINGS, SECTIONS

FEATURES = (
    "bias",
    "is_text",
    "is_heading",
    "is_marked_content",
    "is_headline",
    "is_core",
    "is_densest",
    "in_core",
    "outside_core",
    "in_furniture",
    "in_link_list",
    "in_thread",
    "on_margin",
    "link_density",
    "prose_share",
)

# Minimum link count and link density for an element to count as a link list.
_LIST_LINKS, _LIST_LINK_DENSITY = 3, 0.7
# Character thresholds: prose too long to be a byline, and a block short enough to be a name.
_REAL_PROSE, _SHORT_BLOCK = 150, 40
_REAL_PARAGRAPHS, _SUMMARY_BLOCKS = 3, 4
# Minimum link density for a box between paragraphs to count as promotional.
_BOX_LINK_DENSITY = 0.3
# The tag and style of a plain paragraph.
_PLAIN = ("p", "")


class Layout:
    """Subtree aggregates for a page, and the regions derived from them.

    Subtrees are contiguous in document order, so each aggregate is a difference of prefix sums.
    """

    def __init__(self, page: Page) -> None:
        self.title, self.nodes = page
        self.children = defaultdict(list)
        ends = list(range(1, len(self.nodes) + 1))
        for index in range(len(self.nodes) - 1, 0, -1):
            parent = self.nodes[index].parent
            self.children[parent].append(index)
            ends[parent] = max(ends[parent], ends[index])
        self.ends = np.array(ends)
        self.own_chars = np.array([len(node.text) for node in self.nodes])
        own_link_chars = np.array([node.link_chars for node in self.nodes])
        self.own_prose = self.own_chars - own_link_chars
        self.blocks = self.total(self.own_chars > 0)
        self.link_density = self.total(own_link_chars) / np.maximum(
            self.total(self.own_chars), 1
        )
        self.articles = [
            i for i, node in enumerate(self.nodes) if node.hints.is_article
        ]
        self.mains = [i for i, node in enumerate(self.nodes) if node.hints.is_main]
        self.in_marked = self.within([*self.articles, *self.mains])
        self.headings = [i for i, node in enumerate(self.nodes) if node.tag in HEADINGS]
        self.in_furniture = self._furniture()

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.concatenate(([0], np.cumsum(values)))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def within(self, roots: Iterable[int]) -> np.ndarray:
        """Return a boolean mask of the nodes in the subtrees of ``roots``."""
        mask, end = np.zeros(len(self.nodes), bool), 0
        for root in sorted(roots):
            if root >= end:
                end = self.ends[root]
                mask[root:end] = True
        return mask

    def only(self, indices: Iterable[int]) -> np.ndarray:
        """Return a boolean mask of the nodes at ``indices``."""
        mask = np.zeros(len(self.nodes), bool)
        mask[list(indices)] = True
        return mask

    def _is_top_heading(self, index: int) -> bool:
        text = self.nodes[self.ends[index] - 1].text
        return self.nodes[index].tag == "h1" or bool(text) and text in self.title

    def _furniture(self) -> np.ndarray:
        """Return a mask of nodes marked up as boilerplate, treating nested articles as comments."""
        nodes = self.nodes
        in_article = self.within(self.articles)
        candidates = [i for i, node in enumerate(nodes) if node.hints.is_furniture]
        nested_articles = (i for i in self.articles if in_article[nodes[i].parent])
        candidates += [i for i in nested_articles if nodes[i].tag == "article"]
        # An element with the page's heading and most of its prose is a wrapper, whatever its name.
        landmarks = [*self.mains, *filter(self._is_top_heading, self.headings)]
        prose = self.total(self.own_prose)
        is_wrapper = (self.total(self.only(landmarks)) > 0) & (2 * prose > prose[0])
        boilerplate = self.within(i for i in candidates if not is_wrapper[i])
        if headers := [i for i, node in enumerate(nodes) if node.hints.is_header]:
            content_headers = [
                i
                for i in headers
                if self.in_marked[i] or nodes[i].hints.is_named_content
            ]
            boilerplate |= self.within(headers) & ~(
                self.within(content_headers) & self.within(self.headings)
            )
        return boilerplate


def extract_marked_blocks(page: Page) -> list[str] | None:
    """Return the content blocks of the page's single article or main element, else None."""
    layout = Layout(page)
    for candidates in (layout.articles, layout.mains):
        if roots := [index for index in candidates if not layout.in_furniture[index]]:
            is_content = (
                layout.within(roots) & ~layout.in_furniture & (layout.own_chars > 0)
            )
            has_single_root = roots[-1] < layout.ends[roots[0]]
            return (
                [page.nodes[i].text for i in is_content.nonzero()[0]]
                if has_single_root
                else None
            )
    return None


def features(page: Page) -> np.ndarray:
    """Build the feature matrix, with one row per node and columns in ``FEATURES`` order."""
    layout, nodes = Layout(page), page.nodes
    link_counts = layout.total(np.array([node.links for node in nodes]))
    is_link_list = (link_counts >= _LIST_LINKS) & (
        layout.link_density >= _LIST_LINK_DENSITY
    )
    is_link_list &= layout.total(layout.own_prose > _SHORT_BLOCK) == 0
    is_link_list &= layout.total(layout.only([*layout.articles, *layout.mains])) == 0
    in_link_list = layout.within(is_link_list.nonzero()[0])
    in_thread = _find_comment_threads(layout)
    is_candidate = ~(layout.in_furniture | in_link_list | in_thread)
    prose = layout.total(layout.own_prose * is_candidate)

    headline, (densest, num_paragraphs) = _find_headline(
        layout, is_candidate
    ), _find_densest_element(layout, is_candidate)
    cores = _find_article_cores(layout, prose, headline, densest, num_paragraphs)
    cores += [part for core in cores for part in _find_continuations(layout, core)]
    on_margin = layout.within(
        _find_margin_boxes(layout, prose, cores, headline) + _find_promo_boxes(layout)
    )
    in_core = layout.within(cores) & (is_candidate | (prose > 0)) & ~on_margin
    named_content = (i for i, node in enumerate(nodes) if node.hints.is_named_content)
    columns = {
        "bias": np.ones(len(nodes)),
        "is_text": layout.own_chars > 0,
        "is_heading": layout.only(layout.headings),
        "is_marked_content": layout.only(
            [*layout.articles, *layout.mains, *named_content]
        ),
        "is_headline": layout.only(headline),
        "is_core": layout.only(cores),
        "is_densest": layout.only(densest),
        "in_core": in_core,
        "outside_core": ~in_core,
        "in_furniture": layout.in_furniture & (prose == 0),
        "in_link_list": in_link_list,
        "in_thread": in_thread,
        "on_margin": on_margin,
        "link_density": layout.link_density * ~in_core,
        "prose_share": prose / max(prose[0], 1),
    }
    return np.array([columns[name] for name in FEATURES], np.float32).T


def _find_comment_threads(layout: Layout) -> np.ndarray:
    """Flag runs of similar siblings that each have a short line (e.g. author) above more text."""
    nodes = layout.nodes
    post_groups = defaultdict(list)
    leaves = layout.own_chars.nonzero()[0]
    for index in (layout.blocks >= 2).nonzero()[0].tolist():
        node = nodes[index]
        first_leaf = nodes[leaves[leaves.searchsorted(index)]]
        container_tag = nodes[first_leaf.parent].tag
        is_prose = container_tag in HEADINGS or (
            container_tag == "p" and first_leaf.text.endswith(".")
        )
        if (
            node.tag in SECTIONS
            and len(first_leaf.text) <= _SHORT_BLOCK
            and not is_prose
        ):
            post_groups[node.parent, node.tag, node.hints.style].append(index)
    thread_roots = []
    for (parent, _, style), posts in post_groups.items():
        is_run = (
            len(posts) >= 2
            if style
            else len(posts) >= 3 and np.ptp(layout.blocks[posts]) == 0
        )
        if is_run and not nodes[posts[0]].hints.is_named_content:
            spans_parent = layout.blocks[parent] - layout.blocks[posts].sum() <= 1
            thread_roots += [parent] if spans_parent and parent else posts
    in_thread = layout.within(thread_roots)
    is_only_content = not (layout.own_prose * ~(in_thread | layout.in_furniture)).any()
    return in_thread & (not is_only_content)


def _find_headline(layout: Layout, is_candidate: np.ndarray) -> list[int]:
    """Return the best ``h1`` or title-matching block, if any, preferring marked content."""
    nodes, ranked = layout.nodes, []
    for index in (is_candidate & (layout.own_prose > 0)).nonzero()[0].tolist():
        text = nodes[index].text
        tag = nodes[nodes[index].parent].tag
        is_title = text in layout.title and (
            tag in HEADINGS or 2 * len(text) > len(layout.title)
        )
        if is_title or tag == "h1":
            ranked.append(
                (layout.in_marked[index], tag in HEADINGS, is_title * len(text), -index)
            )
    return [-max(ranked)[-1]] if ranked else []


def _find_densest_element(
    layout: Layout, is_candidate: np.ndarray
) -> tuple[list[int], int]:
    """Return the element, if any, whose direct paragraphs have the most prose, and their count."""
    nodes = layout.nodes
    prose = Counter()
    paragraph_counts = Counter()
    block_counts = layout.blocks.tolist()
    for index in (is_candidate & (layout.own_prose > 0)).nonzero()[0].tolist():
        container = nodes[index].parent
        if container and (block_counts[container] == 1 or nodes[container].tag == "p"):
            container = nodes[container].parent
        prose[container] += len(nodes[index].text) - nodes[index].link_chars
        paragraph_counts[container] += 1
    densest = [container for container, _ in prose.most_common(1)]
    return densest, sum(paragraph_counts[container] for container in densest)


def _find_article_cores(
    layout: Layout,
    prose: np.ndarray,
    headline: list[int],
    densest: list[int],
    num_paragraphs: int,
) -> list[int]:
    """Locate the article by its markup, falling back to the headline, then the densest element."""
    if articles := [index for index in layout.articles if prose[index]]:
        titled = [
            i for i in articles if any(i < block < layout.ends[i] for block in headline)
        ]
        best = max(titled or articles, key=prose.__getitem__)
        if (
            titled
            or 4 * prose[best] >= prose[densest[0]]
            or num_paragraphs < _REAL_PARAGRAPHS
        ):
            return (
                [best]
                if titled
                else [best, *(i for i in headline if layout.in_marked[i])]
            )
    mains = [index for index in layout.mains if prose[index]]
    if not headline:
        return mains[:1] or densest
    lead = _find_lead_element(layout, prose, headline[0])
    body = densest[0]
    # The lead may contain only a summary, with the article body following or enclosing it.
    is_summary = layout.blocks[lead] <= _SUMMARY_BLOCKS and lead not in mains
    is_body = num_paragraphs >= _REAL_PARAGRAPHS and prose[body] > 2 * prose[lead]
    if (
        is_summary
        and is_body
        and _find_dominant_style(layout, prose, body)[0] not in SECTIONS
    ):
        if body >= layout.ends[lead]:
            return [lead, body]
        if body < lead < layout.ends[body]:
            return [body]
    return [lead]


def _find_lead_element(layout: Layout, prose: np.ndarray, headline: int) -> int:
    """Return the headline's nearest ancestor that contains a paragraph or enough other prose."""
    is_paragraph = np.array(
        [(node.tag, node.hints.style) == _PLAIN for node in layout.nodes]
    )
    is_paragraph[: headline + 1] = False
    paragraph_counts = layout.total(is_paragraph & (prose > 0))
    other_prose = prose - prose[headline]
    lead = headline
    min_prose = max(min(_REAL_PROSE, other_prose[0] / 4), 1)
    while lead and not (hints := layout.nodes[lead].hints).is_main:
        has_text = paragraph_counts[lead] or other_prose[lead] >= (
            1 if hints.is_named_content else min_prose
        )
        if has_text and not hints.is_header:
            break
        lead = layout.nodes[lead].parent
    return lead


def _find_dominant_style(
    layout: Layout, prose: np.ndarray, parent: int
) -> tuple[str, str]:
    """Return the child (tag, style) with the most prose, weighting plain paragraphs by count."""
    totals, counts = Counter(), Counter()
    for child in layout.children[parent]:
        key = layout.nodes[child].tag, layout.nodes[child].hints.style
        totals[key] += 0 if key[0] in HEADINGS else prose[child]
        counts[key] += 1
    totals[_PLAIN] *= 1 + counts[_PLAIN]
    return max(totals, key=totals.get)


def _find_continuations(layout: Layout, core: int) -> list[int]:
    """For a core with a content class, return later siblings of that class that have no ``h1``."""
    nodes = layout.nodes
    core_node = layout.nodes[core]
    if (
        not (core_node.hints.style and core_node.hints.is_named_content)
        or core_node.hints.is_article
    ):
        return []
    h1_counts = layout.total(
        layout.only(i for i in layout.headings if nodes[i].tag == "h1")
    )
    siblings = (
        i for i in layout.children[core_node.parent] if i > core and not h1_counts[i]
    )
    return [
        i
        for i in siblings
        if (nodes[i].tag, nodes[i].hints) == (core_node.tag, core_node.hints)
    ]


def _find_margin_boxes(
    layout: Layout, prose: np.ndarray, cores: list[int], headline: list[int]
) -> list[int]:
    """Find boxes above the headline or below the last paragraph in cores not marked as articles."""
    nodes, boxes = layout.nodes, []
    for core in (index for index in cores if not nodes[index].hints.is_article):
        children, dominant_style = layout.children[core], _find_dominant_style(
            layout, prose, core
        )
        body = (
            i
            for i in children
            if (nodes[i].tag, nodes[i].hints.style) in (dominant_style, _PLAIN)
        )
        last_content = max([core, *body, *headline])
        for child in (i for i in children if nodes[i].tag in SECTIONS):
            is_above = any(
                core < block and layout.ends[child] <= block for block in headline
            )
            if is_above or (
                child > last_content and not _is_content_section(layout, child)
            ):
                boxes.append(child)
    return boxes


def _is_content_section(layout: Layout, box: int) -> bool:
    """Check whether a box is named as content, or has paragraphs, few links and no child boxes."""
    tag_counts = Counter(layout.nodes[child].tag for child in layout.children[box])
    min_paragraphs = 1 if tag_counts["h2"] or layout.nodes[box].tag == "section" else 2
    is_body_text = tag_counts["p"] >= min_paragraphs and SECTIONS.isdisjoint(tag_counts)
    has_few_links = layout.link_density[box] < _BOX_LINK_DENSITY
    return layout.nodes[box].hints.is_named_content or (is_body_text and has_few_links)


def _find_promo_boxes(layout: Layout) -> list[int]:
    """Find small, link-heavy boxes that are siblings of paragraphs."""
    nodes = layout.nodes
    paragraph_parents = {node.parent for node in nodes if node.tag == "p"}
    is_link_box = (layout.link_density >= _BOX_LINK_DENSITY) & (
        layout.blocks <= _SUMMARY_BLOCKS
    )
    boxes = (
        i
        for i in is_link_box.nonzero()[0].tolist()
        if nodes[i].tag in ("div", "section")
    )
    return [i for i in boxes if nodes[i].parent in paragraph_parents]
