"""Parse an HTML page into a sequence of leaf text blocks, each with features derived from its tag path."""

import re
from collections import Counter
from collections.abc import Collection, Iterable
from html import unescape
from itertools import chain
from typing import NamedTuple

# Semantic roles, mapped to the keywords that indicate them in tag names and in class, id and role attributes.
ROLE_KEYWORDS = {
    "article": "article",
    "content": "main content post entry story body text prose",
    "header": "header masthead topbar logo banner",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar skip share social tags",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side complementary widget related recommended popular trending rail teaser",
    "notice": "dialog notice cookie cookies consent gdpr alert popup modal overlay disclaimer paywall announcement",
    "advert": "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion",
    "form": "form button label select option fieldset search newsletter subscribe signup login",
    "comments": "comment comments commentlist reply replies discussion respond disqus feedback",
    "hidden": "hidden",
}
# Structural text types, mapped to their tags.
SHAPE_TAGS = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "li dt dd",
    "cell": "td th caption",
    "quotation": "blockquote pre",
    "figure": "figure figcaption",
}
# Features describing how the innermost boilerplate element got its role. The block classifier learns their weights.
CLUES = {
    "declared": "it, or one around it, is such a part by its tag or role attribute, or is hidden",
    "by_class": "a class names it, and not only its id",
    "wholly": "some name has no word but those of roles",
    "everyday": "all its role words are among EVERYDAY_WORDS",
    "echoed": "its id only repeats the words of its first block, as the anchor of a heading does",
    "textual": "it is a section, heading or paragraph",
    "inline": "it lies inside a line of text",
    "also_main": "it is named like a main part too",
    "in_main": "it lies in a main part",
    "nested": "it lies in another element named like a side part",
}
# Ambiguous role keywords that may also be the topic of an article or one of its sections.
EVERYDAY_WORDS = "alert consent discussion feedback foot form label legal popular rail search select side social".split()

PATH_BITS = {
    name: 1 << bit for bit, name in enumerate([*ROLE_KEYWORDS, *SHAPE_TAGS, *CLUES])
}
CLUE_BITS = sum(PATH_BITS[feature] for feature in CLUES)
MAIN_ROLES_MASK = PATH_BITS["article"] | PATH_BITS["content"]
ALL_ROLES_MASK = (1 << len(ROLE_KEYWORDS)) - 1
BOILERPLATE_ROLES_MASK = ALL_ROLES_MASK & ~MAIN_ROLES_MASK

_ROLE_BIT_BY_WORD = {
    word: PATH_BITS[role]
    for role, words in ROLE_KEYWORDS.items()
    for word in words.split()
}
_SHAPE_BIT_BY_TAG = {
    tag: PATH_BITS[shape] for shape, tags in SHAPE_TAGS.items() for tag in tags.split()
}
_CONTAINER_TAGS = (
    "address article aside button center details dialog div dl fieldset footer form header hgroup label legend main "
    "menu nav ol option section select summary table tbody tfoot thead tr ul"
)
_BLOCK_TAGS = {*_CONTAINER_TAGS.split(), *_SHAPE_BIT_BY_TAG}
_INLINE_TAGS = {*"a b em font i ins small span strong sub sup time".split()}
_TEXTUAL_TAGS = {
    "section",
    "p",
    *SHAPE_TAGS["title"].split(),
    *SHAPE_TAGS["heading"].split(),
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}
              (?:(?<=/)>|.*?(?:</\1\s*>|\Z))
            | (/?[a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})(?:>|\Z)
            | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
# Python's integer string conversion limit rejects numbers with thousands of digits.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_ROLE_ATTRIBUTE_PATTERN = re.compile(
    r"\b(?:class|id|role|hidden|style)\b", re.IGNORECASE
)
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    """A leaf text block. ``path`` combines the ``PATH_BITS`` of all its ancestors.

    ``closed`` and ``opened`` count elements since the previous block. ``spaced`` is false if the block continues
    the previous block mid-word.
    """

    text: str
    path: int
    depth: int
    closed: int
    opened: int
    parent: int
    link_chars: int
    spaced: bool


def _tokenize_name(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]


def _role_bitmask(words: Iterable[str]) -> int:
    return sum({_ROLE_BIT_BY_WORD.get(word, 0) for word in words})


def _classify_element(tag: str, attributes: str) -> tuple[int, list[str]]:
    """Return an element's own (non-inherited) ``PATH_BITS`` and its tokenized id."""
    names = {"class": [], "id": [], "role": [tag.split("-")]}
    for name, *values in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name in names:
            names[name] += map(
                _tokenize_name, _MODIFIER_CLASS_PATTERN.sub("", value).split()
            )
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            names["role"].append(["hidden"])
    words = {
        attr: [word for name in attr_names for word in name]
        for attr, attr_names in names.items()
    }
    bits = _SHAPE_BIT_BY_TAG.get(tag, 0) | _role_bitmask(chain(*words.values()))
    if bits & BOILERPLATE_ROLES_MASK:
        boilerplate_names = [
            name
            for name in chain(*names.values())
            if _role_bitmask(name) & BOILERPLATE_ROLES_MASK
        ]
        features = {
            "declared": _role_bitmask(words["role"]) & BOILERPLATE_ROLES_MASK,
            "by_class": _role_bitmask(words["class"]) & BOILERPLATE_ROLES_MASK,
            "wholly": any(
                all(word in _ROLE_BIT_BY_WORD for word in name)
                for name in boilerplate_names
            ),
            "everyday": not _role_bitmask(
                word for word in chain(*boilerplate_names) if word not in EVERYDAY_WORDS
            )
            & BOILERPLATE_ROLES_MASK,
            "textual": tag in _TEXTUAL_TAGS,
            "inline": tag in _INLINE_TAGS,
            "also_main": any(
                _role_bitmask(name) & MAIN_ROLES_MASK
                for name in chain(*names.values())
                if name not in boilerplate_names
            ),
        }
        bits |= sum(
            PATH_BITS[feature] for feature, is_set in features.items() if is_set
        )
    return bits, words["id"]


class _Element(NamedTuple):
    tag: str
    number: int
    own_bits: int
    path: int
    totals_at_start: tuple[int, int, int]


class _PageState:
    """Parser state: extracted blocks and the open element stack. Elements in ``wrappers`` get no boilerplate role."""

    def __init__(self, wrappers: Collection[int]):
        self.blocks: list[Block] = []
        self._wrappers = wrappers
        self._stack = [_Element("", 0, 0, 0, (0, 0, 0))]
        self._open_tags: Counter[str] = Counter()
        self._elements = self._chars = self._titles = self._main_parts = 0
        self._depth_at_block = self._lowest = 1
        self._chars_of_enclosing: dict[int, int] = {}
        self._awaiting_text: tuple[int, list[str]] | None = None

    def starts_leaf(self, tag: str, attributes: str) -> bool:
        """Return whether an inline tag has a boilerplate role, or must be tracked to find where such a tag closes."""
        is_boilerplate = (
            _ROLE_ATTRIBUTE_PATTERN.search(attributes)
            and _classify_element(tag, attributes)[0] & BOILERPLATE_ROLES_MASK
        )
        return bool(self._open_tags[tag] or is_boilerplate)

    def open(self, tag: str, attributes: str) -> None:
        while tag not in _INLINE_TAGS and (
            (top_tag := self._stack[-1].tag) == "p"
            or top_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        self._elements += 1
        self._open_tags[tag] += 1
        (bits, id_words), path = (
            _classify_element(tag, attributes),
            self._stack[-1].path,
        )
        if self._elements in self._wrappers:
            bits &= ~(BOILERPLATE_ROLES_MASK | CLUE_BITS)
        if bits & BOILERPLATE_ROLES_MASK:
            context_bits = PATH_BITS["in_main"] * bool(
                path & MAIN_ROLES_MASK
            ) | PATH_BITS["nested"] * bool(path & BOILERPLATE_ROLES_MASK)
            path = path & (~CLUE_BITS | PATH_BITS["declared"]) | context_bits
            self._awaiting_text = len(self._stack), id_words
        totals = self._chars, self._titles, self._main_parts
        self._stack.append(_Element(tag, self._elements, bits, path | bits, totals))
        self._titles += tag == "h1"
        self._main_parts += tag in ("article", "main") or bool(
            bits & MAIN_ROLES_MASK and not bits & BOILERPLATE_ROLES_MASK
        )

    def _pop(self) -> None:
        element = self._stack.pop()
        self._open_tags[element.tag] -= 1
        self._lowest = min(self._lowest, len(self._stack))
        start_chars, start_titles, start_main_parts = element.totals_at_start
        if (
            element.own_bits & BOILERPLATE_ROLES_MASK
            and self._titles > start_titles
            and self._main_parts > start_main_parts
        ):
            self._chars_of_enclosing[element.number] = self._chars - start_chars

    def close(self, tag: str) -> None:
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            self._pop()

    def add_block(self, text: str, link_chars: int, space_before: bool) -> None:
        if self._awaiting_text:
            (stack_index, id_words), self._awaiting_text = self._awaiting_text, None
            if id_words and id_words == _tokenize_name(text):
                self._stack[stack_index:] = [
                    element._replace(path=element.path | PATH_BITS["echoed"])
                    for element in self._stack[stack_index:]
                ]
        depth = len(self._stack)
        parent = self._stack[-2:][0].number
        closed = self._depth_at_block - self._lowest
        opened = depth - self._lowest
        self._depth_at_block = self._lowest = depth
        self._chars += len(text)
        self.blocks.append(
            Block(
                text,
                self._stack[-1].path,
                depth,
                closed,
                opened,
                parent,
                link_chars,
                space_before,
            )
        )

    def find_wrappers(self) -> set[int]:
        """Find page wrappers that have a boilerplate role, such as a page-wide form.

        A wrapper contains a title, a main content element and most of the page's text.
        """
        while len(self._stack) > 1:
            self._pop()
        return {
            number
            for number, num_chars in self._chars_of_enclosing.items()
            if 2 * num_chars > self._chars
        }


def _read(html: str, wrappers: Collection[int]) -> _PageState:
    page = _PageState(wrappers)
    text_parts = []
    link_chars = 0
    in_link = False
    space_before = True
    tokens = [*_MARKUP_PATTERN.split(html), None, "hr", ""]
    for text, tag, attributes in zip(
        tokens[0::4], tokens[2::4], tokens[3::4], strict=True
    ):
        if text:
            text_parts.append(unescape(text))
            link_chars += in_link * len(text_parts[-1])
        if not tag:
            continue
        is_end_tag = tag[0] == "/"
        name = tag.lstrip("/").lower()
        if name == "a":
            in_link = not is_end_tag
        is_block = name in _BLOCK_TAGS or name == "hr" or "-" in name
        if name == "br":
            text_parts.append(" ")
        elif is_block or (name in _INLINE_TAGS and page.starts_leaf(name, attributes)):
            raw_text = "".join(text_parts)
            if normalized_text := " ".join(raw_text.split()):
                page.add_block(
                    normalized_text, link_chars, space_before or raw_text[0].isspace()
                )
            text_parts = []
            link_chars = 0
            space_before = is_block or (
                raw_text[-1].isspace() if raw_text else space_before
            )
            if is_end_tag:
                page.close(name)
                in_link &= not is_block
            elif name != "hr":
                page.open(name, attributes)
    return page


def extract_leaf_blocks(html: str) -> list[Block]:
    """Extract the text between block-level tags, decoding character references and collapsing whitespace.

    An inline element with a boilerplate role, such as an ad inside a paragraph, becomes a separate block.
    Comments and non-rendered elements, such as scripts, are skipped. Missing end tags are inferred and unmatched
    ones are ignored, so any string can be parsed.
    """
    html = _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    page = _read(html, ())
    wrappers = page.find_wrappers()
    return _read(html, wrappers).blocks if wrappers else page.blocks
