"""Extract the article from a page, given which of its elements have low site-level importance.

Site-level entropy detects content repeated across pages. It misses ads and reader comments, which differ
on every page, and detects nothing on single-page sites. Markup heuristics cover those cases, but a keyword
in a class name is only trusted when the page structure supports it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import dropwhile

from skytables.llm.html_page import (
    HEADINGS,
    PARAGRAPHS,
    PROSE,
    Block,
    Page,
    BoilerplateSignal,
)
from skytables.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Containers above this link density are menus. The lower threshold applies when the name hints at boilerplate.
_MAX_LINK_DENSITY = 0.7
_MAX_HINTED_LINK_DENSITY = 0.4

# A form containing more than this fraction of the text is a page wrapper, regardless of what is outside it.
_MIN_PAGE_FORM_SHARE = 0.9

_BODY_TEXT_TAGS = PROSE - HEADINGS


def main_text(page: Page, low_importance: Sequence[bool]) -> str:
    """Return the article text, one block per line."""
    return "\n".join(
        block.text for block in extract_article_blocks(page, low_importance)
    )


def extract_article_blocks(page: Page, low_importance: Sequence[bool]) -> list[Block]:
    """Return the article blocks. Fall back to markup alone if importance pruning leaves only headings or nothing."""
    markup_boilerplate = _mark_boilerplate(page)
    blocks = _select_article_blocks(page, markup_boilerplate, low_importance)
    if all(page.elements[block.element].tag in HEADINGS for block in blocks):
        return _select_article_blocks(
            page, markup_boilerplate, [False] * len(page.elements)
        )
    return blocks


def _select_article_blocks(
    page: Page, markup_boilerplate: list[bool], low_importance: Sequence[bool]
) -> list[Block]:
    is_article = [
        element.is_article and not pruned
        for element, pruned in zip(page.elements, markup_boilerplate)
    ]
    in_article = propagate_to_descendants(page, is_article)
    article_counts = _subtree_sums(page, enumerate(is_article))
    site_boilerplate = [
        is_low and not n_articles
        for is_low, n_articles in zip(low_importance, article_counts)
    ]
    if any(site_boilerplate):
        site_boilerplate = _unmark_main_content(
            page,
            site_boilerplate,
            _unpruned_blocks(page, markup_boilerplate),
            in_article,
        )
    blocks = _unpruned_blocks(
        page, _mark_pruned(page, markup_boilerplate, site_boilerplate, in_article)
    )
    if article_blocks := [block for block in blocks if in_article[block.element]]:
        return article_blocks

    root = _find_prose_root(page, blocks)
    in_root = propagate_to_descendants(
        page, [idx == root for idx in range(len(page.elements))]
    )
    content_blocks = _unpruned_blocks(
        page,
        _mark_pruned(
            page,
            markup_boilerplate,
            site_boilerplate,
            in_root if root else _mark_article_parts(page, blocks),
        ),
    )
    # Without article markup the end of the article is unknown, so keep every unpruned block from its start onward.
    return list(dropwhile(lambda block: not in_root[block.element], content_blocks))


def _unmark_main_content(
    page: Page,
    site_boilerplate: list[bool],
    blocks: list[Block],
    in_article: list[bool],
) -> list[bool]:
    """Clear the boilerplate flag on subtrees containing most of the article, even if the site published it twice."""
    article_blocks = [block for block in blocks if in_article[block.element]]
    content_blocks = article_blocks or [
        block for block in blocks if page.elements[block.element].tag in PARAGRAPHS
    ]
    total_chars = sum(len(block.text) for block in article_blocks or blocks)
    exempt = propagate_to_descendants(
        page,
        [
            flagged and 2 * n_chars > total_chars
            for flagged, n_chars in zip(
                site_boilerplate, _count_subtree_chars(page, content_blocks)
            )
        ],
    )
    return [
        flagged and not is_exempt
        for flagged, is_exempt in zip(site_boilerplate, exempt)
    ]


def _mark_pruned(
    page: Page,
    markup_boilerplate: list[bool],
    site_boilerplate: list[bool],
    in_article: list[bool],
) -> list[bool]:
    """Flag elements to prune. Plain prose in an article is kept even if the site repeats it, e.g. a standard heading."""
    pruned = [
        flagged
        or (repeated and not (inside and element.tag in PROSE and not element.name))
        for element, flagged, repeated, inside in zip(
            page.elements, markup_boilerplate, site_boilerplate, in_article
        )
    ]
    return propagate_to_descendants(page, pruned)


def _mark_boilerplate(page: Page) -> list[bool]:
    """Flag boilerplate elements by markup and link density, applying signals from strongest to weakest."""
    pruned = _mark_definite_boilerplate(page)
    for signal, confirm in (
        (BoilerplateSignal.NAME, _find_boilerplate_by_name),
        (BoilerplateSignal.HINT, _find_boilerplate_by_hint),
    ):
        suspects = [
            idx
            for idx, element in enumerate(page.elements)
            if element.sign == signal and not pruned[idx]
        ]
        if suspects:
            for idx in confirm(page, suspects, _unpruned_blocks(page, pruned)):
                pruned[idx] = True
            pruned = propagate_to_descendants(page, pruned)
    return pruned


def _mark_definite_boilerplate(page: Page) -> list[bool]:
    elements = page.elements
    chars = _count_subtree_chars(page, page.blocks)
    link_chars = _link_chars(page, page.blocks)
    title_counts = _count_subtree_titles(page)
    in_article = propagate_to_descendants(
        page, [element.is_article for element in elements]
    )
    is_boilerplate = [False]
    for idx, element in enumerate(elements[1:], 1):
        is_site_header = (
            "header" in (element.tag, element.name.removeprefix("site-"))
            and not in_article[idx]
        )
        is_prose = element.tag in PARAGRAPHS or (
            in_article[idx] and element.tag in PROSE and not element.name
        )
        is_menu = (
            not is_prose
            and not title_counts[idx]
            and link_chars[idx] > _MAX_LINK_DENSITY * chars[idx]
        )
        is_boilerplate.append(
            is_site_header or is_menu or element.sign == BoilerplateSignal.CERTAIN
        )
    return propagate_to_descendants(page, is_boilerplate)


def _find_boilerplate_by_name(
    page: Page, suspects: list[int], blocks: list[Block]
) -> list[int]:
    """Return the suspects flagged by name, excluding page wrappers such as the forms some sites use.

    A wrapper contains most of the text and leaves no plausible article content outside it.
    """
    chars = _count_subtree_chars(page, blocks)
    title_counts = _count_subtree_titles(page)
    body_chars = _count_subtree_chars(page, blocks, _BODY_TEXT_TAGS)

    def is_page_wrapper(idx: int) -> bool:
        is_page_form = (
            page.elements[idx].tag == "form"
            and chars[idx] > _MIN_PAGE_FORM_SHARE * chars[0]
        )
        contains_article = title_counts[idx] or (
            not title_counts[0] and body_chars[idx] == body_chars[0]
        )
        return is_page_form or (contains_article and 2 * chars[idx] > chars[0])

    return [idx for idx in suspects if not is_page_wrapper(idx)]


def _find_boilerplate_by_hint(
    page: Page, suspects: list[int], blocks: list[Block]
) -> list[int]:
    """Return the suspects flagged by a hint that have high link density or are not part of the article."""
    elements = page.elements
    chars = _count_subtree_chars(page, blocks)
    link_chars = _link_chars(page, blocks)
    is_article = [
        element.is_article and n_chars > 0 for element, n_chars in zip(elements, chars)
    ]
    is_non_main_article = [
        flagged and element.tag != "main"
        for element, flagged in zip(elements, is_article)
    ]
    if any(is_article):
        in_article, indexed_article_flags = propagate_to_descendants(
            page, is_non_main_article if any(is_non_main_article) else is_article
        ), enumerate(is_article)
        is_content = [
            inside or n_articles > 0
            for inside, n_articles in zip(
                in_article, _subtree_sums(page, indexed_article_flags)
            )
        ]
    else:
        heading_chars = _count_subtree_chars(page, blocks, HEADINGS)
        body_chars = _count_subtree_chars(page, blocks, _BODY_TEXT_TAGS)
        is_article_part = [
            2 * n_chars > chars[0] or min(prose_counts) > 0
            for n_chars, *prose_counts in zip(chars, heading_chars, body_chars)
        ]
        is_suspect = [
            element.sign == BoilerplateSignal.HINT and not is_part
            for element, is_part in zip(elements, is_article_part)
        ]
        in_suspect = propagate_to_descendants(page, is_suspect)
        root = _find_prose_root(
            page, [block for block in blocks if not in_suspect[block.element]]
        )
        in_article = propagate_to_descendants(
            page, [idx == root != 0 for idx in range(len(elements))]
        )
        is_content = [
            inside or is_part for inside, is_part in zip(in_article, is_article_part)
        ]
    is_link_dense = [
        n_link_chars > _MAX_HINTED_LINK_DENSITY * n_chars and 2 * n_chars < chars[0]
        for n_link_chars, n_chars in zip(link_chars, chars)
    ]
    return [idx for idx in suspects if is_link_dense[idx] or not is_content[idx]]


def _find_prose_root(page: Page, blocks: list[Block]) -> int:
    """Return the index of the innermost container with all the prose, including headings, and most of the text."""
    chars = _count_subtree_chars(page, blocks)
    prose_chars = _count_subtree_chars(page, blocks, PROSE)
    candidates = (
        idx
        for idx, element in enumerate(page.elements)
        if element.tag not in PROSE
        and prose_chars[idx] == prose_chars[0] > 0
        and 2 * chars[idx] > chars[0]
    )
    return max(candidates, default=0)


def _mark_article_parts(page: Page, blocks: list[Block]) -> list[bool]:
    """Flag containers with prose and their descendants, for pages where only the body contains the whole article."""
    element_counts = zip(
        page.elements[1:], _count_subtree_chars(page, blocks, PROSE)[1:]
    )
    return propagate_to_descendants(
        page,
        [
            False,
            *(
                prose_chars > 0 and element.tag not in PROSE
                for element, prose_chars in element_counts
            ),
        ],
    )


def _count_subtree_chars(
    page: Page, blocks: list[Block], tags: frozenset[str] | None = None
) -> list[int]:
    """Count the characters of ``blocks`` per subtree. If ``tags`` is given, count only blocks directly in those tags."""
    selected_blocks = (
        blocks
        if tags is None
        else (block for block in blocks if page.elements[block.element].tag in tags)
    )
    return _subtree_sums(
        page, ((block.element, len(block.text)) for block in selected_blocks)
    )


def _link_chars(page: Page, blocks: list[Block]) -> list[int]:
    return _subtree_sums(page, ((block.element, block.link_chars) for block in blocks))


def _count_subtree_titles(page: Page) -> list[int]:
    return _subtree_sums(
        page, enumerate(element.tag in ("h1", "main") for element in page.elements)
    )


def _subtree_sums(page: Page, indexed_values: Iterable[tuple[int, int]]) -> list[int]:
    sums = [0] * len(page.elements)
    for idx, value in indexed_values:
        sums[idx] += value
    for idx in range(len(sums) - 1, 0, -1):
        sums[page.elements[idx].parent] += sums[idx]
    return sums


def propagate_to_descendants(page: Page, flags: Sequence[bool]) -> list[bool]:
    """Return, for each element, whether it or any of its ancestors is flagged."""
    propagated = list(flags)
    for idx, element in enumerate(page.elements[1:], 1):
        propagated[idx] = propagated[idx] or propagated[element.parent]
    return propagated


def _unpruned_blocks(page: Page, pruned: list[bool]) -> list[Block]:
    return [block for block in page.blocks if not pruned[block.element]]
