"""Extract the main text of HTML pages by inferring each host's template.

Tokens emitted together by a template occur equally often on every page of its host, so frequent
tokens are grouped into equivalence classes by occurrence vector. A class is valid if its tokens
appear in a consistent order and each occurrence is nested within a single gap of the enclosing
class. The nested valid classes form the template, and the text in their gaps fills its slots.
See Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).

Vectors are compared using a sum of hashes, which allows partial aggregation, and each page is
matched against its host's classes independently. This avoids grouping a host's pages in one task.
"""

from __future__ import annotations

from collections.abc import Container, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.expressions import to_valid_utf8, unpack_rows, url_host
from shelfcast.llm.html_tokens import (
    ARTICLE,
    CLOSES,
    CONTAINER,
    FURNITURE,
    HEADLINE,
    MAIN,
    OPENS,
    SECTION,
    TEXT,
    Token,
    tokenize_page,
)
from shelfcast.llm.runtime import annotate_rows
from shelfcast.sources.workspace import materialize

# Template text longer than both this limit and the slot text is treated as a duplicated article.
_MAX_NOTICE_LENGTH = 200
_OUTLINE_SCHEMA = "roles array<long>, flags array<int>, prose array<int>"
_CLASS_OCCURRENCES_SCHEMA = (
    "sightings array<struct<class: long, roles: array<long>, parent: long, valid: boolean>>, "
    "main long"
)
_EXTRACTION_SCHEMA = (
    "text string, slots array<struct<slot: long, text: string, main: boolean>>"
)


def infer_templates(
    pages: DataFrame,
    *,
    min_pages: int = 5,
    min_share: float = 0.2,
    min_agreement: float = 0.95,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Infer each host's valid equivalence classes from all of its pages.

    Each row contains the ``host``, the ordered token ``roles`` of one class, the role of the
    ``parent`` token after which it is nested, and ``main_roles``, the roles of its elements that
    contain the article on most pages where they appear.

    Args:
        min_pages: Minimum number of a host's pages that must contain a token for it to be frequent.
        min_share: Minimum fraction of a host's pages that must contain the token. This limits a
            template to ``1 / min_share`` times the average page size.
        min_agreement: Minimum fraction of a class's pages on which it must be properly nested and
            identically ordered, so a few malformed pages do not invalidate a large host's template.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    host_pages = pages.select(
        url_host(url_col).alias("host"), to_valid_utf8(html_col).alias("html")
    )
    outlines = annotate_rows(
        host_pages.filter(F.col("host") != ""),
        [F.col("html")],
        _parse_outline,
        _OUTLINE_SCHEMA,
    )
    outlines = outlines.withColumn("page", F.xxhash64("html")).drop("html")
    outlines = materialize(outlines, "outlines")
    classes = materialize(
        _find_equivalence_classes(outlines, min_pages, min_share), "token-classes"
    )

    inputs = [F.col(name) for name in ("roles", "flags", "prose", "classes")]
    annotated = annotate_rows(
        outlines.join(classes, "host"),
        inputs,
        _find_class_occurrences,
        _CLASS_OCCURRENCES_SCHEMA,
    )
    return _select_valid_classes(
        annotated.select("host", "main", F.inline("sightings")), min_agreement
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    *,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article and ``slots`` with all non-template text.

    A slot is identified by the role of the preceding template token. The article consists of the
    headline and the slots in the template's main element. Elements marked up as boilerplate (menus,
    ads, forms, comments, etc.) are excluded unless they wrap the whole article. Text blocks are
    decoded, trimmed and joined with single spaces.

    Multi-part articles are returned in full, in document order. The main content includes other
    elements with the main element's role, except link lists, and the text between and adjacent to
    them. If the main element is not an ``<article>``, sibling sections and the rest of any
    enclosing ``<main>`` are also included.

    Pages without a matching template, such as those with a null URL or from a host with few pages,
    fall back to the element containing most of their prose. If the template covers most of an
    article, the article is treated as duplicated across the host and retained. Null and empty pages
    produce an empty string, long pages are parsed in full, and duplicate rows get the same result.
    Empty input produces empty output. Existing columns with the same names as the output columns
    are overwritten.

    Args:
        templates: Output of ``infer_templates``. Inferred from ``pages`` by default.
    """
    if templates is None:
        templates = infer_templates(pages, url_col=url_col, html_col=html_col)
    host_templates = templates.groupBy("host").agg(
        F.collect_list("roles").alias("classes"),
        F.flatten(F.collect_list("main_roles")).alias("main_roles"),
    )
    rows = pages.select(F.struct("*").alias("row"), url_host(url_col).alias("host"))
    rows = rows.join(materialize(host_templates, "templates"), "host", "left")
    inputs = [
        to_valid_utf8(F.col("row")[html_col]),
        F.col("classes"),
        F.col("main_roles"),
    ]
    return unpack_rows(
        annotate_rows(rows, inputs, _extract_page_content, _EXTRACTION_SCHEMA),
        "text",
        "slots",
    )


def _parse_outline(html: str) -> tuple:
    return tuple(zip(*tokenize_page(html)))[:3]


def _find_equivalence_classes(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Group the roles of each host's frequent tokens by occurrence vector.

    Each occurrence adds its page hash to the token's sum, so equal vectors produce equal sums.
    Classes without tags are dropped because they are text quoted across pages, not template markup.
    """
    tokens = outlines.select("host", "page", F.inline(F.arrays_zip("roles", "flags")))
    vectors = tokens.groupBy("host", F.col("roles").alias("role")).agg(
        F.sum(F.col("page").cast("decimal(20)")).alias("vector"),
        F.bool_or(F.col("flags").bitwiseAND(TEXT) == 0).alias("is_tag"),
    )
    page_roles = outlines.select(
        "host", F.explode(F.array_distinct("roles")).alias("role")
    )
    support = (
        page_roles.groupBy("host", "role").count().filter(F.col("count") >= min_pages)
    )
    page_counts = outlines.groupBy("host").agg(F.count("*").alias("pages"))
    frequent_roles = support.join(page_counts, "host").filter(
        F.col("count") >= min_share * F.col("pages")
    )
    return (
        vectors.join(frequent_roles, ["host", "role"], "left_semi")
        .groupBy("host", "vector")
        .agg(
            F.sort_array(F.collect_list("role")).alias("roles"),
            F.bool_or("is_tag").alias("tags"),
        )
        .filter("tags")
        .groupBy("host")
        .agg(F.collect_list("roles").alias("classes"))
    )


def _select_valid_classes(occurrences: DataFrame, min_agreement: float) -> DataFrame:
    """Keep classes with a valid order meeting ``min_agreement``; pick main roles by majority."""
    group_keys = ["host", "class", "valid", "roles"]
    vote = F.when(F.array_contains("roles", F.col("main")), F.col("main")).alias("vote")
    page_count = F.sum("pages").alias("pages")
    parent = F.min("parent").alias("parent")
    valid_classes = (
        occurrences.groupBy(*group_keys, vote)
        .agg(F.count("*").alias("pages"), parent)
        .groupBy(group_keys)
        .agg(
            page_count, parent, F.collect_list(F.struct("vote", "pages")).alias("votes")
        )
        .groupBy("host", "class")
        .agg(
            page_count,
            F.max(F.struct("pages", "valid", "roles", "parent", "votes")).alias(
                "usual"
            ),
        )
        .filter(
            F.col("usual.valid")
            & (F.col("usual.pages") >= min_agreement * F.col("pages"))
        )
    )
    majority_votes = F.filter(
        "usual.votes", lambda votes: 2 * votes["pages"] > F.col("pages")
    )
    main_roles = F.array_compact(majority_votes["vote"]).alias("main_roles")
    return valid_classes.select("host", "usual.roles", "usual.parent", main_roles)


@dataclass
class _ClassOccurrence:
    """Token order, nesting and validity of one equivalence class on one page."""

    order: list[int]
    parent: int | None
    tokens: int = 0
    valid: bool = True


def _match_classes(
    roles: Sequence[int], classes: Sequence[Sequence[int]]
) -> tuple[dict[int, _ClassOccurrence], list[int | None]]:
    """Match classes against a page and return their occurrences and each token's slot.

    The slot is the most recent token of the innermost open class. Class tokens have no slot.
    """
    class_by_role = {
        role: class_idx for class_idx, members in enumerate(classes) for role in members
    }
    occurrences: dict[int, _ClassOccurrence] = {}
    open_classes: dict[int, int] = {}
    slots, slot = [], None
    for role in roles:
        class_idx = class_by_role.get(role)
        if class_idx is None:
            slots.append(slot or 0)
            continue
        slots.append(None)
        if class_idx not in occurrences:
            occurrences[class_idx] = _ClassOccurrence([], slot)
        occurrence = occurrences[class_idx]
        class_size = len(classes[class_idx])
        if occurrence.tokens < class_size:
            occurrence.order.append(role)
        occurrence.valid &= occurrence.order[occurrence.tokens % class_size] == role
        # A class opened in this class's previous gap is invalid unless it also closed there.
        while (
            class_idx in open_classes
            and (inner_idx := open_classes.popitem()[0]) != class_idx
        ):
            occurrences[inner_idx].valid = False
        occurrence.tokens += 1
        if occurrence.tokens % class_size:
            open_classes[class_idx] = role
        slot = next(reversed(open_classes.values()), None)
    for occurrence in occurrences.values():
        occurrence.valid &= len(set(occurrence.order)) == len(occurrence.order)
    return occurrences, slots


def _find_class_occurrences(
    roles: list[int], flags: list[int], prose: list[int], classes: list[list[int]]
) -> tuple:
    occurrences, slots = _match_classes(roles, classes)
    records = [
        (classes[i][0], occ.order, occ.parent, occ.valid)
        for i, occ in occurrences.items()
    ]
    tokens = list(map(Token, roles, flags, prose))
    return records, _find_main_element(_find_content_regions(tokens, slots), ()).role


class _Region(NamedTuple):
    role: int
    flags: int
    tokens: range
    prose: int
    parent: int | None


def _find_content_regions(
    tokens: Sequence[Token], slots: Sequence[int | None]
) -> list[_Region]:
    """Return the non-boilerplate containers in post-order (children before parents)."""
    weights = [token.prose * (slot is not None) for token, slot in zip(tokens, slots)]
    weights = weights if any(weights) else [token.prose for token in tokens]
    regions, open_tags, total = [], [], 0
    for position, (token, weight) in enumerate(zip(tokens, weights)):
        total += weight
        if token.flags & OPENS:
            open_tags.append((position, total))
        elif token.flags & CLOSES:
            start, start_total = open_tags.pop()
            role, flags = tokens[start][:2]
            if flags & CONTAINER and not flags & FURNITURE:
                parent = open_tags[-1][0] if open_tags else None
                regions.append(
                    _Region(
                        role, flags, range(start, position), total - start_total, parent
                    )
                )
    return regions


def _find_main_element(
    regions: Sequence[_Region], main_roles: Container[int]
) -> _Region:
    """Return the template's main element, falling back to a heuristic based on the page's prose.

    The fallback is the innermost container with over two thirds of the prose in slots, or the
    article element enclosing or nested within it.
    """
    candidates = [region for region in regions if region.role in main_roles]
    if candidates:
        return max(candidates, key=lambda region: region.prose)
    root = regions[-1]
    fallback = next(
        (region for region in regions if 3 * region.prose > 2 * root.prose), root
    )
    articles = [r for r in regions if r.flags & ARTICLE and 3 * r.prose >= root.prose]
    return max(reversed(articles), key=lambda region: region.prose, default=fallback)


def _parts(
    tokens: Sequence[Token], regions: Sequence[_Region], main: _Region
) -> list[_Region]:
    """Return the other containers that hold parts of the main element's article."""
    other_regions = [region for region in regions if region is not main]
    parts = [
        r
        for r in other_regions
        if r.role == main.role and r.prose and not _is_link_list(tokens, r)
    ]
    if not main.flags & ARTICLE:
        enclosing_regions = [
            region for region in regions if main.tokens.start in region.tokens
        ]
        parents = {
            region.parent for region in enclosing_regions if region.flags & SECTION
        }
        parts += [r for r in other_regions if r.flags & SECTION and r.parent in parents]
        parts += [r for r in enclosing_regions if r.flags & MAIN]
    return parts


def _is_link_list(tokens: Sequence[Token], region: _Region) -> bool:
    content_tokens = [
        tokens[i] for i in region.tokens if not tokens[i].flags & FURNITURE
    ]
    return all(2 * token.prose <= len(token.text) for token in content_tokens)


def _find_extra_article_blocks(
    tokens: Sequence[Token],
    blocks: Sequence[int],
    regions: Sequence[_Region],
    main: _Region,
) -> list[int]:
    """Return the indices of article blocks outside the main element.

    Includes every block from the article's first part to its last, plus any prose directly in their
    common container before or after them, such as a lead paragraph.
    """
    parts = _parts(tokens, regions, main)
    if not parts:
        return []
    start = min(part.tokens.start for part in (main, *parts))
    stop = max(part.tokens.stop for part in (main, *parts))
    ancestor_span = next(
        r.tokens for r in regions if r.tokens.start <= start and stop <= r.tokens.stop
    )
    excluded: set[int] = set()
    for span in (region.tokens for region in reversed(regions)):
        if (span.stop < start or stop < span.start) and span.start not in excluded:
            excluded.update(span)
    candidates = (
        i
        for i in blocks
        if i in ancestor_span and i not in main.tokens and i not in excluded
    )
    return [i for i in candidates if start < i < stop or tokens[i].prose]


def _extract_page_content(
    html: str, classes: list[list[int]] | None, main_roles: list[int] | None
) -> tuple:
    tokens = tokenize_page(html)
    _, slots = _match_classes([token.role for token in tokens], classes or ())
    regions = _find_content_regions(tokens, slots)
    main = _find_main_element(regions, main_roles or ())
    blocks = [
        i for i, token in enumerate(tokens) if token.flags & (TEXT | FURNITURE) == TEXT
    ]
    article_blocks = [i for i in blocks if i in main.tokens]
    extra_blocks = _find_extra_article_blocks(tokens, blocks, regions, main)

    def text_length(positions: Sequence[int]) -> int:
        return sum(len(tokens[position].text) for position in positions)

    def select_content_blocks(positions: Sequence[int]) -> list[int]:
        return [
            i for i in positions if slots[i] is not None or tokens[i].flags & HEADLINE
        ]

    def is_duplicate_article(positions: Sequence[int]) -> bool:
        content = select_content_blocks(positions)
        has_body = any(not tokens[i].flags & HEADLINE for i in content)
        return not has_body or text_length(positions) - text_length(content) > max(
            text_length(content), _MAX_NOTICE_LENGTH
        )

    is_duplicate = is_duplicate_article(article_blocks)
    if not (is_duplicate and is_duplicate_article(article_blocks + extra_blocks)):
        extra_blocks = [i for i in extra_blocks if slots[i] is not None]
    if not is_duplicate:
        article_blocks = select_content_blocks(article_blocks)
    if not any(tokens[i].flags & HEADLINE for i in article_blocks):
        preceding_blocks = (
            i for i in blocks if i < main.tokens.start and slots[i] is not None
        )
        article_blocks = [i for i in preceding_blocks if tokens[i].flags & HEADLINE][
            -1:
        ] + article_blocks

    selected_blocks = {*article_blocks, *extra_blocks}
    return " ".join(tokens[i].text for i in sorted(selected_blocks)), [
        (slot, token.text, i in selected_blocks)
        for i, (token, slot) in enumerate(zip(tokens, slots))
        if token.flags & TEXT and slot is not None
    ]
