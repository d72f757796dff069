"""Parse an HTML page into text blocks and scored candidate containers for main content extraction.

Boilerplate, such as menus, adverts and comments, is detected by tag, role, class or link density, and is removed.
The parser accepts arbitrary markup and runs in linear time without recursion.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# HTML element categories: void (no content), raw text (content is not markup), inline, candidate article containers,
# and boilerplate.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label link mark meta nobr picture q rp "
    "rt ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
CONTAINER_TAGS = set("article body center div form main section td".split())
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
# Keywords in a class, id or role that indicate boilerplate, user comments or article content, and keywords that mark
# a class as a modifier (e.g. "has-sidebar") rather than the element's name.
BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies copyright dialog foot footer gdpr header masthead menu menubar "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended related search share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
COMMENT_WORDS = set("comment commentlist comments disqus replies reply respond".split())
ARTICLE_WORDS = set("article articlebody content entry main post story".split())
MODIFIER_WORDS = set("category has is no tag with without".split())
# The open elements that each start tag implicitly closes, and the tags that limit the scope of that search.
IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "tr": ("tr",),
}
IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th"))
SCOPE_TAGS = ("dl", "menu", "ol", "table", "ul")
PARAGRAPH_CLOSING_TAGS = CONTAINER_TAGS.union(
    SCOPE_TAGS,
    "address aside blockquote details dialog fieldset figure footer h1 h2 h3 h4 h5 h6 header nav p pre".split(),
)

# The fraction of a container's score propagated to its parent, and the link density threshold for menus.
CHILD_SCORE_WEIGHT = 0.5
MENU_LINK_DENSITY = 0.7
MAX_PATH_LENGTH = 240

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>?"""
    r"""|<(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
)
_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d{2,}|\d{4,}")
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


class Container(NamedTuple):
    """An element spanning the text blocks from ``first`` to ``stop`` (zero-based, end-exclusive).

    ``path`` lists the tags and classes from the root, with page-specific numbers masked. ``build`` is a signature
    shared by structurally identical elements, and ``named`` is true if it is based on more than a generic tag.
    """

    score: float
    path: str
    build: int
    named: bool
    first: int
    stop: int


@dataclass(slots=True)
class _Element:
    """A DOM element with aggregate statistics for its content after pruning."""

    tag: str
    names: tuple[str, ...] = ()
    is_link: bool = False
    is_furniture: bool = False
    is_banned: bool = False
    is_landmark: bool = False
    holds_landmark: bool = False
    holds_paragraph: bool = False
    all_prose: int = 0
    prose: int = 0
    link_text: int = 0
    links: int = 0
    score: float = 0.0
    children: list = field(default_factory=list)


def _tokenize(html: str) -> Iterator[str | re.Match]:
    """Yield text runs and tag matches, skipping comments and the content of raw text elements."""
    position = 0
    while token := _TOKEN.search(html, position):
        if token.start() > position:
            yield html[position : token.start()]
        position = token.end()
        tag = (token["tag"] or "").lower()
        if tag in RAW_TEXT_TAGS:
            if not token["closing"] and not token["attributes"].endswith("/"):
                position = _RAW_END_PATTERNS[tag].search(html, position).start()
        elif tag not in ("", "html", "head", "body"):
            yield token
    yield html[position:]


def _create_element(tag: str, raw_attributes: str, in_code: bool) -> _Element:
    """Create and classify an element from its start tag.

    Classification ignores classes inside code (syntax highlighting) and heading ids (which repeat the heading text).
    """
    if not raw_attributes:
        return _Element(
            tag,
            is_furniture=tag in BOILERPLATE_TAGS,
            is_landmark=tag in ("article", "main"),
        )
    attributes = defaultdict(
        str,
        {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        },
    )
    ids = [] if re.fullmatch("h[1-6]", tag) else attributes["id"].split()
    words_by_name = {
        name: [word.lower() for word in _WORD.findall(name)]
        for name in attributes["class"].split() + ids
    }
    names = {
        name: words
        for name, words in words_by_name.items()
        if MODIFIER_WORDS.isdisjoint(words[:-1])
    }
    words = {attributes["role"].lower(), attributes["itemprop"].lower()}.union(
        *(() if in_code else names.values())
    )
    is_hidden = (
        "hidden" in attributes
        or attributes["aria-hidden"] == "true"
        or _HIDDEN_STYLE.search(attributes["style"])
    )
    is_banned = bool(is_hidden or words & COMMENT_WORDS)
    is_boilerplate = (
        is_banned
        or tag in BOILERPLATE_TAGS
        or (tag != "main" and bool(words & BOILERPLATE_WORDS))
    )
    is_landmark = not is_boilerplate and (
        tag in ("article", "main") or bool(words & ARTICLE_WORDS)
    )
    return _Element(
        tag,
        tuple(sorted(names)),
        tag == "a" and "href" in attributes,
        is_boilerplate,
        is_banned,
        is_landmark,
    )


def _parse(html: str) -> list[_Element]:
    """Return all elements in document order, body first. Unclosed elements are closed along with their parent."""
    body = _Element("body")
    elements = [body]
    stack = [body]
    depths = defaultdict(list)

    def get_innermost_depth(tags: tuple[str, ...]) -> int:
        return max((depths[tag][-1] for tag in tags if depths[tag]), default=0)

    def close_elements(depth: int) -> None:
        while 0 < depth < len(stack):
            depths[stack.pop().tag].pop()

    for token in _tokenize(html):
        if isinstance(token, str):
            stack[-1].children.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", token))
                if "&" in token
                else token
            )
            continue
        tag = token["tag"].lower()
        if token["closing"]:
            close_elements(
                get_innermost_depth((tag,))
                if tag not in INLINE_TAGS or stack[-1].tag in INLINE_TAGS
                else 0
            )
        elif tag in IMPLIED_END_TAGS and get_innermost_depth(
            IMPLIED_END_TAGS[tag]
        ) > get_innermost_depth(SCOPE_TAGS):
            close_elements(get_innermost_depth(IMPLIED_END_TAGS[tag]))
        elif tag in PARAGRAPH_CLOSING_TAGS:
            close_elements(get_innermost_depth(("p",)))
        if (
            token["closing"]
            or tag in VOID_TAGS
            or (
                tag not in CONTAINER_TAGS and token["attributes"].endswith((" /", '"/'))
            )
        ):
            stack[-1].children.append("" if tag in INLINE_TAGS else " ")
            continue
        element = _create_element(
            tag, token["attributes"], bool(depths["code"] or depths["pre"])
        )
        stack[-1].children.append(element)
        depths[tag].append(len(stack))
        stack.append(element)
        elements.append(element)
    return elements


def _is_menu(element: _Element) -> bool:
    is_candidate = element.tag == "div" or (
        element.links > 1
        and (element.tag in CONTAINER_TAGS or element.tag in SCOPE_TAGS)
    )
    is_link_dense = element.link_text > MENU_LINK_DENSITY * (
        element.link_text + element.prose
    )
    return (
        is_candidate
        and is_link_dense
        and not (element.is_landmark or element.holds_landmark)
    )


def _prune_and_aggregate(elements: list[_Element]) -> None:
    """Prune boilerplate and aggregate statistics for the remaining elements, bottom-up.

    An apparent boilerplate element is kept if it contains an article and most of the page's non-link text, since some
    sites wrap the whole page in a single form.
    """
    for element in reversed(elements):
        direct_chars = sum(
            len(child.strip()) for child in element.children if isinstance(child, str)
        )
        nested_chars = sum(
            child.all_prose for child in element.children if not isinstance(child, str)
        )
        element.prose, element.score, element.all_prose = (
            direct_chars,
            direct_chars,
            0 if element.is_link else direct_chars + nested_chars,
        )
    for element in reversed(elements):
        for index, child in enumerate(element.children):
            if isinstance(child, str):
                continue
            has_article = (
                child.holds_landmark or child.tag == "article"
            ) and not child.is_banned
            wraps_main_content = (
                has_article and 2 * child.all_prose > elements[0].all_prose
            )
            if (child.is_furniture and not wraps_main_content) or _is_menu(child):
                element.children[index] = " "
                continue
            element.prose += child.prose
            element.link_text += child.link_text
            element.links += child.links
            is_landmark_part = element.is_landmark and not (
                child.names or child.is_landmark
            )
            element.score += child.score * (
                CHILD_SCORE_WEIGHT
                if child.tag in CONTAINER_TAGS and not is_landmark_part
                else 1
            )
            element.holds_landmark |= child.is_landmark or child.holds_landmark
            element.holds_paragraph |= child.tag == "p"
        if element.is_link and not element.holds_paragraph:
            element.link_text, element.links = (
                element.link_text + element.prose,
                element.links + 1,
            )
            element.prose = element.score = 0


def _build_path(parent_path: str, element: _Element) -> str:
    """Build the element's normalized path, hashing the parent path if it exceeds ``MAX_PATH_LENGTH``."""
    segment = ".".join(
        [
            element.tag,
            *sorted({_SERIAL_NUMBER.sub("#", name) for name in element.names}),
        ]
    )
    return f"{parent_path if len(parent_path) <= MAX_PATH_LENGTH else xxhash.xxh64_hexdigest(parent_path.encode())}/{segment}"


def _score(element: _Element) -> float:
    """Score a container. An article scores twice its non-link text length; others discount text by nesting depth."""
    if element.tag == "article":
        return 2.0 * element.prose
    return element.score * (1.5 if element.is_landmark else 1.0)


def outline(html: str) -> tuple[list[str], list[Container]]:
    """Return the page's text blocks and containers.

    Blocks have boilerplate removed and whitespace collapsed. The containers always include the body.
    """
    elements = _parse(html)
    _prune_and_aggregate(elements)
    blocks, containers, text_buffer = [], [], []

    def flush_block() -> None:
        if block := " ".join("".join(text_buffer).split()):
            blocks.append(block)
        text_buffer.clear()

    stack = [(elements[0], iter(elements[0].children), "body", 0, 0)]
    while stack:
        element, children, path, path_hash, first_block = stack[-1]
        child = next(children, None)
        if isinstance(child, str):
            text_buffer.append(child)
        elif child is None:
            stack.pop()
            if element.tag not in INLINE_TAGS:
                flush_block()
            if element.tag in CONTAINER_TAGS:
                is_named = bool(element.names) or element.tag in ("article", "section")
                signature = path_hash >> 2 << 1 | (
                    element.holds_paragraph and not is_named
                )
                containers.append(
                    Container(
                        _score(element),
                        path,
                        signature,
                        is_named,
                        first_block,
                        len(blocks),
                    )
                )
        elif child.tag in INLINE_TAGS:
            stack.append((child, iter(child.children), path, path_hash, first_block))
        else:
            flush_block()
            child_hash = xxhash.xxh64_intdigest(
                ".".join([child.tag, *child.names]).encode(), path_hash
            )
            stack.append(
                (
                    child,
                    iter(child.children),
                    _build_path(path, child),
                    child_hash,
                    len(blocks),
                )
            )
    return blocks, containers
