"""Extract visible text and metadata from HTML. Every regex runs in linear time."""

import re
from dataclasses import dataclass
from html import unescape

# Elements that start a new line of text.
_BLOCK_TAG_NAMES = (
    "address article aside blockquote body br dd div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr li main nav ol option p pre section table td th title tr ul"
)

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"<]*+"|'[^'<]*+')?+)*+"""
_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII
_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*+>|\Z))",
    _FLAGS,
)
_BLOCK_TAG = re.compile(
    rf"</?(?:{'|'.join(_BLOCK_TAG_NAMES.split())})(?=[\s/>]){_ATTRIBUTES}>", _FLAGS
)
_ANY_TAG = re.compile(rf"<[/!?]?[a-z]{_ATTRIBUTES}>", _FLAGS)
_METADATA_TAG = re.compile(
    rf"<(a|html|meta|title)(?=[\s/>])({_ATTRIBUTES})>([^<]*+)", _FLAGS
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_REFERENCE = re.compile(r"&#0*+([0-9]{8})[0-9]*+|&#0+(?=[0-9])")
_BREAK = "\0"


@dataclass(frozen=True)
class ParsedPage:
    """The visible text and metadata of a page. Links are (href, anchor text) pairs."""

    text: str
    title: str | None
    language: str | None
    metas: list[dict[str, str]]
    links: list[tuple[str, str]]


def _unescape_entities(markup: str) -> str:
    # Truncate long numeric references: Python refuses to parse integers with thousands of digits,
    # and eight digits already exceed the Unicode range.
    return unescape(_LONG_REFERENCE.sub(r"&#\1", markup)) if "&" in markup else markup


def _to_plain_text(markup: str) -> str:
    return " ".join(_unescape_entities(markup).split())


def parse_page(html: str) -> ParsedPage:
    """Extract one line of text per block element, skipping comments, scripts and styles."""
    visible = _HIDDEN.sub("", html.replace(_BREAK, ""))
    lines = map(
        _to_plain_text, _ANY_TAG.sub("", _BLOCK_TAG.sub(_BREAK, visible)).split(_BREAK)
    )
    title, language, metas, links = None, None, [], []
    for tag, raw_attrs, tag_text in _METADATA_TAG.findall(visible):
        attrs = {
            key.lower(): _unescape_entities("".join(v))
            for key, *v in _ATTRIBUTE.findall(raw_attrs)
        }
        match tag.lower():
            case "a" if "href" in attrs:
                links.append((attrs["href"], _to_plain_text(tag_text)))
            case "meta":
                metas.append(attrs)
            case "title" if title is None:
                title = _to_plain_text(tag_text)
            case "html" if language is None:
                language = attrs.get("lang")
    return ParsedPage("\n".join(filter(None, lines)), title, language, metas, links)
