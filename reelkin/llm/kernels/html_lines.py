"""Extract text lines from HTML pages and detect template lines shared with neighbouring pages."""

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby, islice
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Zones, ordered by how strongly the markup identifies text as main content. FURNITURE marks boilerplate.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)
_ZONES = {"main": MAIN, "article": ARTICLE}

# Block tags end a line, containers group lines, void tags have no content, and boilerplate never holds article text.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_CONTAINER_TAGS = frozenset("article div main section td".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select style svg template "
    "textarea title video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
}
# Inline formatting elements. Leaving one unclosed does not prevent its parent from being implicitly closed.
_FORMATTING_TAGS = frozenset("b big code em font i s small strike strong tt u".split())
# Attributes and keywords that identify an element as boilerplate or as the article body.
_NAMING_ATTRIBUTES = frozenset({"class", "id", "role", "itemprop"})
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts aside banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies copyright disqus footer form gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar".split()
)
_ARTICLE_NAME_PATTERN = re.compile("(?:article|entry|post|story)(?:body|content|text)")
# Names such as "has-sidebar" or "tag-cookies" are modifiers and do not identify the element's role.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
_WORD_BREAK_PATTERN = re.compile("[-_]+|(?<=[a-z])(?=[A-Z][a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MENU_LINK_DENSITY = 0.8
_TEMPLATE_SLOT_RATIO = 0.25


class _Element(NamedTuple):
    """An open element. ``is_suspect`` flags likely boilerplate, which can be a false positive for page wrappers.

    ``scope`` is the tag of the innermost non-formatting element, including this one.
    """

    tag: str
    zone: int
    is_suspect: bool
    box: int
    scope: str


def _classify_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> tuple[int, bool]:
    """Return the element's zone and whether it is suspected boilerplate."""
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    if tag in ("html", "body"):
        return parent.zone, parent.is_suspect
    if parent.zone == FURNITURE or tag in _BOILERPLATE_TAGS or is_hidden:
        return FURNITURE, True
    zone = max(parent.zone, _ZONES.get(attributes.get("role") or tag, UNMARKED))
    words = {tag}
    for name in " ".join(
        attributes[key] or "" for key in attributes.keys() & _NAMING_ATTRIBUTES
    ).split():
        tokens = [
            token.lower().rstrip("0123456789")
            for token in _WORD_BREAK_PATTERN.split(name)
        ]
        if _ARTICLE_NAME_PATTERN.fullmatch("".join(tokens)):
            zone = ARTICLE
        elif _MODIFIER_WORDS.isdisjoint(tokens):
            words.update(tokens)
    is_page_header = "header" in words and zone == UNMARKED
    return zone, parent.is_suspect or is_page_header or not words.isdisjoint(
        _BOILERPLATE_WORDS
    )


class _Line(NamedTuple):
    text: str
    zone: int
    box: int
    heading: str | None


class _LineParser(HTMLParser):
    """Collect one line per text block and build the container tree. Tolerates unclosed and misnested tags."""

    def __init__(self):
        super().__init__()
        self.lines: list[_Line] = []
        self.title, self.outer_boxes = "", [0]
        self._open = [_Element("", UNMARKED, False, 0, "")]
        self._n_open = Counter()
        self._pieces: list[str] = []
        self._holder = None
        self._n_linked = 0
        self._heading = None
        self._after_break = False

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self.end_line()
        if tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].scope, ()):
            self.handle_endtag(self._open[-1].scope)
        if tag not in _VOID_TAGS:
            self._enter(tag, dict(attrs))

    def _enter(self, tag: str, attributes: dict[str, str | None]):
        if tag in ("h1", "main") and self._open[-1].zone != FURNITURE:
            # Ancestors of the headline or main element are not boilerplate, so clear their suspect flag.
            depth = len(self._open) - 1
            while self._open[depth].is_suspect:
                self._open[depth], depth = (
                    self._open[depth]._replace(is_suspect=False),
                    depth - 1,
                )
        parent = self._open[-1]
        # Per the HTML standard, a nested article represents a comment on the outer article.
        is_comment = tag == "article" and self._n_open[tag]
        zone, is_suspect = (
            (FURNITURE, True)
            if is_comment
            else _classify_element(tag, attributes, parent)
        )
        if tag in _CONTAINER_TAGS:
            self.outer_boxes.append(parent.box)
        container_id = (
            len(self.outer_boxes) - 1 if tag in _CONTAINER_TAGS else parent.box
        )
        self._open.append(
            _Element(
                tag,
                zone,
                is_suspect,
                container_id,
                parent.scope if tag in _FORMATTING_TAGS else tag,
            )
        )
        self._n_open[tag] += 1
        self._heading = tag if tag in _HEADING_TAGS else self._heading

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.end_line()
        closed_tag = None if self._n_open[tag] else tag
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def handle_data(self, data):
        element = self._open[-1]
        if not element.is_suspect:
            self._pieces.append(data)
            if data.strip():
                self._holder, self._after_break = element, False
                self._n_linked += len(data.strip()) if self._n_open["a"] else 0
        elif element.tag == "title" and not self._n_open["svg"]:
            self.title += data

    def end_line(self):
        text = " ".join("".join(self._pieces).split())
        is_menu = (
            self._n_linked >= _MENU_LINK_DENSITY * len(text) and self._heading != "h1"
        )
        if text and (self._holder.zone == ARTICLE or not is_menu):
            self.lines.append(
                _Line(text, self._holder.zone, self._holder.box, self._heading)
            )
        self._pieces.clear()
        self._holder, self._n_linked, self._heading, self._after_break = (
            None,
            0,
            None,
            False,
        )


def _find_side_containers(
    lines: list[_Line], headline: _Line, parent_ids: list[int]
) -> list[int]:
    """Return the id of each line's outermost side container, or 0 if it has none.

    A side container includes neither the headline nor the container with the most text.
    """
    text_lengths, main_ids = Counter(), {0}
    for line in lines:
        text_lengths[line.box] += len(line.text)
    for container_id in (headline.box, max(text_lengths, key=text_lengths.get)):
        while container_id not in main_ids:
            main_ids.add(container_id)
            container_id = parent_ids[container_id]
    side_ids = []
    for container_id, parent_id in enumerate(parent_ids):
        side_ids.append(
            0 if container_id in main_ids else side_ids[parent_id] or container_id
        )
    return [side_ids[line.box] for line in lines]


def parse_lines(html: str) -> dict:
    """Extract the ``lines`` of a page's highest-ranked zone.

    The result also holds their side container ids (``boxes``), ``is_article`` and the ``headline``.
    """
    parser = _LineParser()
    # The parser rejects unknown marked sections, which browsers skip like comments.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_line()
    zone = max((line.zone for line in parser.lines), default=UNMARKED)
    lines = [line for line in parser.lines if line.zone == zone]
    headings = (line for line in lines if line.heading)
    headline = min(
        headings, key=lambda line: (line.heading, -len(line.text)), default=None
    )
    return {
        "lines": [line.text for line in lines],
        "boxes": (
            _find_side_containers(lines, headline, parser.outer_boxes)
            if headline
            else [0] * len(lines)
        ),
        "is_article": zone == ARTICLE,
        "headline": parser.title + (headline.text if headline else ""),
    }


def _lcs_lengths(left: list, right: list) -> np.ndarray:
    """Return the longest common subsequence length of ``left`` and each prefix of ``right``."""
    right_values = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_values == value))
        )
    return lengths


def longest_common_subsequence(left: list, right: list) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence, using linear memory (Hirschberg 1975)."""
    common = set(left).intersection(right)
    if not common:
        return []
    indices = [i for i, value in enumerate(left) if value in common]
    left, right = [left[i] for i in indices], [
        value for value in right if value in common
    ]
    n_prefix = len(commonprefix([left, right]))
    n_suffix = len(commonprefix([left[n_prefix:][::-1], right[n_prefix:][::-1]]))
    left, right = (
        left[n_prefix : len(left) - n_suffix],
        right[n_prefix : len(right) - n_suffix],
    )
    if len(left) < 2 or not right:
        inner = [i for i, value in enumerate(left) if value in right]
    else:
        mid = len(left) // 2
        forward_lengths = _lcs_lengths(left[:mid], right)
        split = int(
            np.argmax(
                forward_lengths + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            )
        )
        inner = longest_common_subsequence(left[:mid], right[:split])
        inner += [
            mid + i for i in longest_common_subsequence(left[mid:], right[split:])
        ]
    return [
        *indices[:n_prefix],
        *(indices[n_prefix + i] for i in inner),
        *indices[len(indices) - n_suffix :],
    ]


def _mark_template_containers(is_shared: list[bool], boxes: list[int]) -> list[bool]:
    """Extend the mask to side containers that start with a shared line or contain many, such as comment sections."""
    is_template = []
    for container_id, group in groupby(zip(boxes, is_shared), key=lambda pair: pair[0]):
        flags = [flag for _, flag in group]
        is_template_slot = container_id != 0 and (
            flags[0] or sum(flags) >= max(2, _TEMPLATE_SLOT_RATIO * len(flags))
        )
        is_template += [is_template_slot or flag for flag in flags]
    return is_template


def _is_duplicate_page(page: dict, other: dict) -> bool:
    """Return whether ``other`` duplicates the content of ``page``. The check is not symmetric."""
    if page["lines"] == other["lines"]:
        return True
    if page["headline"] is None or page["headline"] != other["headline"]:
        return False
    return page["is_article"] or 2 * len(
        longest_common_subsequence(page["lines"], other["lines"])
    ) > len(page["lines"])


def find_template_lines(
    page: dict, boxes: list[int], neighbours: list[dict], n_partners: int
) -> dict:
    """Align a page with its nearest neighbours and return the per-line ``is_shared`` mask and ``partner_ids``."""
    votes, partner_ids = [0] * len(page["lines"]), []
    for neighbour in sorted(
        neighbours,
        key=lambda neighbour: -len(commonprefix([page["path"], neighbour["path"]])),
    ):
        if len(partner_ids) == n_partners:
            break
        if not _is_duplicate_page(page, neighbour):
            partner_ids.append(neighbour["page_id"])
            for i in longest_common_subsequence(page["lines"], neighbour["lines"]):
                votes[i] += 1
    min_votes = (
        max(len(partner_ids), 2) if page["is_article"] else len(partner_ids) // 2 + 1
    )
    return {
        "is_shared": _mark_template_containers(
            [count >= min_votes for count in votes], boxes
        ),
        "partner_ids": partner_ids,
    }


def read_pages(pages: pa.Array) -> pa.Array:
    """Apply ``parse_lines`` to a batch of HTML documents."""
    line_fields = {"lines": pa.list_(pa.string()), "boxes": pa.list_(pa.int32())}
    result_type = pa.struct(
        {**line_fields, "is_article": pa.bool_(), "headline": pa.string()}
    )
    return pa.array([parse_lines(html.as_py()) for html in pages], result_type)


def _iter_page_dicts(pages: pa.StructArray) -> Iterator[dict]:
    """Yield each row as a dict. Columnar conversion, with NumPy for the hashes, is much faster than row-wise."""
    lines = pages.field("lines")
    field_names = [name for name in pages.type.names if name != "lines"]
    hashes = np.asarray(lines.values)
    offsets = np.asarray(lines.offsets).tolist()
    for start, end, *values in zip(
        offsets, offsets[1:], *(pages.field(name).to_pylist() for name in field_names)
    ):
        yield dict(zip(field_names, values), lines=hashes[start:end].tolist())


def compare_pages(
    pages: pa.Array, boxes: pa.Array, neighbours: pa.Array, n_partners: int
) -> pa.Array:
    """Apply ``find_template_lines`` to a batch of pages, each with a list of neighbours."""
    result_type = pa.struct(
        {"is_shared": pa.list_(pa.bool_()), "partner_ids": pa.list_(pa.int64())}
    )
    neighbour_iter = _iter_page_dicts(neighbours.flatten())
    counts = neighbours.value_lengths().to_pylist()
    rows = zip(
        _iter_page_dicts(pages),
        boxes.to_pylist(),
        (list(islice(neighbour_iter, count)) for count in counts),
    )
    return pa.array(
        [find_template_lines(*row, n_partners) for row in rows], result_type
    )


def are_copies(pages: pa.Array, others: pa.Array) -> pa.Array:
    """Return whether the two pages in each pair are mutual duplicates."""
    pairs = zip(_iter_page_dicts(pages), _iter_page_dicts(others))
    return pa.array(
        [
            _is_duplicate_page(page, other) and _is_duplicate_page(other, page)
            for page, other in pairs
        ],
        pa.bool_(),
    )
