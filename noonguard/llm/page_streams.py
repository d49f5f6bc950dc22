"""Web pages as trees of blocks, and as token streams in which repeated elements appear once."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

#: Contents of these are not text of the page.
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|select)\b.*?(?:</\1\s*>|\Z)"
                    r"|<![^>]*>|<\?[^>]*>", re.S | re.I)
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>[^<>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements inside a line of text. A line break is white space in it.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
#: An opening tag closes these open elements, up to the nearest of the limits.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
LIMITS = frozenset("ul ol dl table div section article body".split())

TEXT, END = "#", ">"


@dataclass
class Element:
    """An element with its blocks of text and elements in order; ``stream`` is set when it ends."""

    name: str
    children: list = field(default_factory=list)
    stream: tuple[str, ...] = ()
    slots: int = 0

    def close(self) -> None:
        stream, last = [self.name], None
        for child in self.children:
            tokens = (TEXT,) if isinstance(child, str) else child.stream
            if tokens != last:
                stream += tokens
                self.slots += 1 if isinstance(child, str) else child.slots
            last = tokens
        self.stream = (*stream, END + self.name[1:])

    def blocks(self, slot: int = 0):
        """Each block of text with its slot, its place among the text tokens of the stream."""
        last, first = None, slot
        for child in self.children:
            tokens = (TEXT,) if isinstance(child, str) else child.stream
            if tokens != last:
                first, slot = slot, slot + (1 if isinstance(child, str) else child.slots)
            last = tokens
            if isinstance(child, str):
                yield first, child
            else:
                yield from child.blocks(first)


def element_name(tag: str, attributes: str) -> str:
    """The tag and the names in its class, id and role, without numbers that tell pages apart."""
    words = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
    names = {re.sub(r"[^a-z]+", "-", word).strip("-") for word in words.lower().split()}
    return ".".join([f"<{tag}", *sorted(names - {""})])


def parse_page(html: str) -> Element:
    """The tree of a page. Elements without text are left out; missing end tags are made up for."""
    root = Element("<page")
    stack, text = [root], []

    def end_block() -> None:
        if text:
            block = " ".join(unescape("".join(text)).split())
            text.clear()
            if block:
                stack[-1].children.append(block)

    def end_element() -> None:
        element = stack.pop()
        element.close()
        if element.slots:
            stack[-1].children.append(element)

    html, at = UNSEEN.sub("", html), 0
    for tag in TAG.finditer(html):
        text.append(html[at:tag.start()])
        at = tag.end()
        name = tag[2].lower()
        if name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        end_block()
        if tag[1]:
            if any(e.name.split(".")[0] == f"<{name}" for e in stack[1:]):
                while stack[-1].name.split(".")[0] != f"<{name}":
                    end_element()
                end_element()
            continue
        open_tags = [e.name.split(".")[0][1:] for e in stack]
        if open_tags[-1] == "p":
            end_element()
        for depth in range(len(open_tags) - 1, 0, -1):
            if open_tags[depth] in CLOSES.get(name, ()):
                while len(stack) > depth:
                    end_element()
            elif open_tags[depth] in LIMITS:
                break
        if name not in EMPTY and not tag[3].endswith("/"):
            stack.append(Element(element_name(name, tag[3])))
    text.append(html[at:])
    end_block()
    while len(stack) > 1:
        end_element()
    root.close()
    return root
