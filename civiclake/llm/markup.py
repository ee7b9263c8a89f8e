"""Tokenise possibly malformed HTML into a flat list of tag and text tokens, with the features used to score them."""

import html
import re
from collections import Counter
from typing import NamedTuple

# HTML elements grouped by role. Any other element is treated as inline, with the kind "other".
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
INLINE_TAGS = frozenset(
    "a abbr b cite code em font i img mark q s small span strong sub sup time u".split()
)
VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav noscript object select svg template".split()
)
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())

# Patterns for class, id and role values. Boilerplate matches on words within a name, main content on whole names.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has.)(?<!with.)(?<!no.)(?<!tag.)(?<!category.)"
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog|disqus"
    r"|foot|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination|popup|promo|related"
    r"|replies|reply|share|sharing|side|sidebar|social|sponsor[a-z]*|subscribe|toolbar|topbar|widgets?"
    r"|(?<![a-z][-_])(?:(?:site|page|main|top)[-_])?header)(?![a-z])"
)
_CONTENT_NAME = re.compile(
    r"(?<!\S)(?:article|content|entry|main|post|story)(?:[-_]?(?:body|content|text))?(?!\S)"
)

_TOKEN = re.compile(
    r"""(?P<text>(?:[^<]++|<(?![a-z/!?]))++)
      | <!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)>?
      | <[^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects decimal strings with thousands of digits; eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Main-content marker levels, from weakest to strongest.
UNMARKED, NAMED, MAIN, ARTICLE = range(4)


class Token(NamedTuple):
    """A tag or text token. A tag's ``text`` is a space for block-level tags and empty otherwise."""

    kind: str
    is_tag: bool
    text: str
    mark: int


class _Element(NamedTuple):
    name: str
    block: str
    mark: int
    in_link: bool
    in_furniture: bool


def tokenize_html(page: str) -> list[Token]:
    """Tokenise a page, dropping scripts, styles and comments and collapsing each boilerplate element to one tag."""
    tokens = _HtmlTokenizer(trust_wrappers=True).read(page)
    if any(token.mark or token.text.strip() for token in tokens):
        return tokens
    # Some sites wrap the whole page in a form, or in an element named after its sidebar.
    return _HtmlTokenizer(trust_wrappers=False).read(page)


class _HtmlTokenizer:
    def __init__(self, trust_wrappers: bool):
        self._trust_wrappers = trust_wrappers
        self._tokens: list[Token] = []
        self._stack = [_Element("", "body", UNMARKED, False, False)]
        self._open_count: Counter[str] = Counter()

    def read(self, page: str) -> list[Token]:
        for text, _, closing, name, attributes in _TOKEN.findall(page):
            if text:
                self._text(text)
            elif closing:
                self._close(name.lower())
            elif name:
                self._open(name.lower(), attributes)
        return self._tokens

    def _text(self, text: str) -> None:
        parent = self._stack[-1]
        if not parent.in_furniture:
            decoded = (
                html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._tokens.append(
                Token(
                    f"{parent.block} {'link' if parent.in_link else 'text'}",
                    False,
                    decoded,
                    parent.mark,
                )
            )

    def _open(self, name: str, attributes: str) -> None:
        block = self._stack[-1].block
        if (block == "p" and name in BLOCK_TAGS and name != "br") or (
            block == name and name in _CLOSED_BY_SIBLING
        ):
            self._close(block)
        parent = self._stack[-1]
        if parent.in_furniture and self._trust_wrappers and name != "main":
            mark, is_boilerplate = UNMARKED, True
        else:
            mark, is_boilerplate = _classify(name, attributes, parent.mark)
            is_boilerplate |= parent.in_furniture and not mark
        self._tag(
            name, "<furniture>" if is_boilerplate else f"<{_normalize_tag_name(name)}>"
        )
        if name not in VOID and not (attributes.endswith("/") and name != "a"):
            block = name if name in BLOCK_TAGS else parent.block
            in_link = parent.in_link or name == "a"
            self._stack.append(
                _Element(name, block, max(mark, parent.mark), in_link, is_boilerplate)
            )
            self._open_count[name] += 1
            if mark:
                # Emit an empty token so the content marker is recorded even if the element is empty.
                self._text("")

    def _close(self, name: str) -> None:
        while self._open_count[name]:
            closed = self._stack.pop()
            self._open_count[closed.name] -= 1
            if closed.name == name:
                if closed.in_furniture:
                    return
                break
        self._tag(name, f"</{_normalize_tag_name(name)}>")

    def _tag(self, name: str, kind: str) -> None:
        parent = self._stack[-1]
        if not parent.in_furniture:
            self._tokens.append(
                Token(kind, True, " " if name in BLOCK_TAGS else "", parent.mark)
            )


def _normalize_tag_name(name: str) -> str:
    return name if name in BLOCK_TAGS or name in INLINE_TAGS else "other"


def _classify(name: str, attributes: str, parent_mark: int) -> tuple[int, bool]:
    """Return an element's content marker level and whether it is boilerplate."""
    if name in ("html", "body"):
        return UNMARKED, False
    mark = ARTICLE if name == "article" else MAIN if name == "main" else UNMARKED
    # An article's header contains its title, so it is not boilerplate.
    is_boilerplate = name in BOILERPLATE_TAGS and not (
        name == "header" and parent_mark == ARTICLE
    )
    if not attributes or name == "main":
        return mark, is_boilerplate
    attr_values = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    identifiers = " ".join(
        attr_values.get(key, "") for key in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in attr_values or _HIDING_STYLE.search(
        attr_values.get("style", "")
    )
    if is_boilerplate or is_hidden or _BOILERPLATE_NAME.search(identifiers):
        return UNMARKED, True
    has_content_name = name in ("div", "section", "td") and _CONTENT_NAME.search(
        identifiers
    )
    return (
        max(
            mark,
            (
                MAIN
                if attr_values.get("role") == "main"
                else NAMED if has_content_name else UNMARKED
            ),
        ),
        False,
    )
