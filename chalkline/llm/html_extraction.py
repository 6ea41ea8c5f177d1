"""Extract the main text of web pages using tag-path ratios.

Unlike menus and notices, an article's paragraphs share a tag path and have high text and punctuation density per
node (Wu et al., "Web News Extraction via Path Ratios", 2013). Text length and punctuation counts are aggregated per
path and fused into one score. Scores are smoothed over the tree to retain the headings, lists and short lines
between paragraphs, and text is extracted from the paths that score above a threshold.

Each page is processed independently, so the job is a single scan without a shuffle.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.llm.html_blocks import HEADING_TAGS, Page, TagPath, parse_page
from chalkline.llm.workers import map_texts

PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؛؟।]")

# Elements that structure text within an article, as opposed to those that divide a page into regions.
FLOW_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre ul".split()
)

# Tags and class, id or role tokens that mark an element as boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# A token that follows one of these describes the layout or topic, not boilerplate: "has-sidebar", "tag-cookies".
QUALIFIERS = {"and", "category", "has", "no", "tag", "with", "without"}
# Combined with these, a boilerplate token still labels a page section ("ad-slot"). With others, it may be a topic.
LAYOUT_NAMES = set(
    "area article articles bar block body box button buttons container content inline item links list post posts "
    "reader section signup slot text title top unit user wrap wrapper".split()
)

OUTSIDE_ARTICLE_PRIOR = 0.02
LABEL_PENALTY, TOPIC_PENALTY = 0.02, 0.5
PROSE_SCORE = 10
DECAY = 0.5
THRESHOLD = 0.45
MIN_UNLINKED_SHARE = 0.25


def _get_boilerplate_markers(path: TagPath) -> set[str]:
    names = {
        name
        for previous, name in zip(("", *path.names), path.names)
        if previous not in QUALIFIERS
    }
    return names & BOILERPLATE_NAMES | {path.tag} & BOILERPLATE_TAGS


def _detect_wrappers(page: Page) -> list[bool]:
    """Flag paths that contain either ``main`` or a headline, a paragraph and most of the text, regardless of name."""
    lengths = [0] * len(page.paths)
    tags = [{path.tag} & {"main", "h1", "p"} for path in page.paths]
    for block in page.blocks:
        lengths[block.path] += len(block.unlinked)
    for path_id in range(len(page.paths) - 1, 0, -1):
        lengths[page.paths[path_id].parent] += lengths[path_id]
        tags[page.paths[path_id].parent] |= tags[path_id]
    return [
        "main" in subtree_tags
        or (
            path.tag != "header"
            and {"h1", "p"} <= subtree_tags
            and 2 * n_chars > lengths[0]
        )
        for path, subtree_tags, n_chars in zip(page.paths, tags, lengths, strict=True)
    ]


def _detect_prose_overrides(page: Page, ratios: list[float]) -> list[bool]:
    """Flag paths in the article that have a boilerplate token but still score as prose after the penalty.

    An element takes the best score in its subtree. Headings are too short to score, so topic tokens are allowed there.
    """
    content_tag = (
        "article" if any(path.tag == "article" for path in page.paths) else "main"
    )
    in_article = [False]
    for path in page.paths[1:]:
        in_article.append(in_article[path.parent] or path.tag == content_tag)
    max_ratios = list(ratios)
    overrides = [False] * len(ratios)
    for path_id in range(len(page.paths) - 1, 0, -1):
        if (
            not in_article[path_id]
            or (path := page.paths[path_id]).tag in BOILERPLATE_TAGS
        ):
            continue
        if markers := _get_boilerplate_markers(path):
            is_topic = bool(set(path.names) - BOILERPLATE_NAMES - LAYOUT_NAMES)
            score = max_ratios[path_id] * (TOPIC_PENALTY if is_topic else LABEL_PENALTY)
            overrides[path_id] = score > PROSE_SCORE or (
                is_topic and path.tag in HEADING_TAGS
            )
        if overrides[path_id] or not markers:
            max_ratios[path.parent] = max(max_ratios[path.parent], max_ratios[path_id])
    return overrides


def _compute_priors(page: Page, exempt: list[bool]) -> list[float]:
    """Return each path's prior based on its markup: 0 in boilerplate, 1 in an article and a small value elsewhere."""
    markers = [set()]
    in_article = [False]
    priors = [OUTSIDE_ARTICLE_PRIOR]
    for path, is_exempt in zip(page.paths[1:], exempt[1:], strict=True):
        markers.append(
            markers[path.parent]
            | (set() if is_exempt else _get_boilerplate_markers(path))
        )
        in_article.append(in_article[path.parent] or path.tag in ("article", "main"))
        is_headline = (
            in_article[-1] and path.tag in HEADING_TAGS and markers[-1] == {"header"}
        )
        priors.append(
            0
            if markers[-1] and not is_headline
            else 1 if in_article[-1] else OUTSIDE_ARTICLE_PRIOR
        )
    return priors


def _compute_text_ratios(page: Page) -> list[float]:
    """Return, for each path, the geometric mean of text length, punctuation count and their per-node averages.

    Link text is excluded except in headings, and a path that is mostly link text scores 0.
    """
    node_counts, lengths, unlinked_lengths, punct_counts = (
        [0] * len(page.paths) for _ in range(4)
    )
    for block in page.blocks:
        node_counts[block.path] += 1
        lengths[block.path] += len(block.text)
        scored_text = (
            block.text if page.paths[block.path].tag in HEADING_TAGS else block.unlinked
        )
        unlinked_lengths[block.path] += len(scored_text)
        punct_counts[block.path] += len(PUNCTUATION.findall(scored_text))
    return [
        (
            (chars * chars / n * (1 + punct) * (1 + punct / n)) ** 0.25
            if chars > MIN_UNLINKED_SHARE * total_chars
            else 0
        )
        for n, total_chars, chars, punct in zip(
            node_counts, lengths, unlinked_lengths, punct_counts, strict=True
        )
    ]


def compute_fused_scores(page: Page) -> list[float]:
    """Score each path as its text ratio times its prior, capping prose overrides so they can't displace the article."""
    ratios = _compute_text_ratios(page)
    wrappers = _detect_wrappers(page)
    scores = [
        prior * ratio
        for prior, ratio in zip(_compute_priors(page, wrappers), ratios, strict=True)
    ]
    if not any(overrides := _detect_prose_overrides(page, ratios)):
        return scores
    priors = _compute_priors(
        page, [any(flags) for flags in zip(wrappers, overrides, strict=True)]
    )
    score_cap = max(*scores, PROSE_SCORE)
    return [
        min(prior * ratio, score_cap)
        for prior, ratio in zip(priors, ratios, strict=True)
    ]


def smooth_scores(page: Page, scores: list[float]) -> list[float]:
    """Raise each nonzero path score to the maximum in its own or an enclosing region.

    A region is an article, or otherwise the nearest non-flow element. Scores also propagate up to text directly
    inside enclosing regions, scaled by ``DECAY`` at each level. The body's score does not propagate down.
    """
    regions = [0]
    for path_id, path in enumerate(page.paths[1:], 1):
        enclosing = regions[path.parent]
        regions.append(
            enclosing
            if path.tag in FLOW_TAGS or page.paths[enclosing].tag == "article"
            else path_id
        )
    top_down = [0.0] * len(scores)
    for path_id, score in enumerate(scores):
        top_down[regions[path_id]] = max(top_down[regions[path_id]], score)
    bottom_up = list(top_down)
    edges = [
        (child, regions[page.paths[child].parent])
        for child in range(1, len(scores))
        if regions[child] == child
    ]
    for child, parent in reversed(edges):
        bottom_up[parent] = max(
            bottom_up[parent], DECAY * bottom_up[child] * (1 if parent else DECAY)
        )
    for child, parent in edges:
        top_down[child] = max(top_down[child], top_down[parent] if parent else 0)
    return [
        max(top_down[i], bottom_up[i]) if score else 0
        for i, score in zip(regions, scores, strict=True)
    ]


def get_main_text(html: str) -> str:
    page = parse_page(html)
    scores = smooth_scores(page, compute_fused_scores(page))
    threshold = THRESHOLD * max(scores)
    return "\n".join(
        block.text for block in page.blocks if scores[block.path] > threshold
    )


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article blocks in document order, one per line.

    The whole page is parsed, however long or badly nested. The text is empty if the HTML is null, empty or only
    boilerplate. Regions with similar scores are all kept. An existing ``text`` column is replaced; rows and other
    columns are preserved.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [get_main_text(page) for page in batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", map_texts(pages.sparkSession, html, extract, "string", 2**22)
    )
