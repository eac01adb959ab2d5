"""Reading activity counters out of one fetched repository page.

A small document tree is built with the standard library's ``html.parser``
and the counters are looked up by tag and class. This is the per-row helper
behind the Arrow-batched UDF in ``operators.crawl``; everything else about
crawl results is done with Spark expressions.

Rules: a class matches any one token of the ``class`` attribute and "first"
means document order. An element selected *by class* that is missing gives
"0". A missing bare ``a`` or ``span``, or a final element that is empty or has
several child nodes, means the page was not fully rendered.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content; a start tag closes them at once.
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem",
    "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame",
    "image", "isindex", "nextid", "spacer",
])

# Counter names in output order.
FIELDS = ["commits", "branches", "releases", "contributors", "issues", "pull_requests",
          "watchers", "stars", "forks"]


class Element:
    """An element of the document tree; children are elements or text strings."""

    __slots__ = ("tag", "classes", "children", "parent")

    def __init__(self, tag: str, classes: tuple[str, ...], parent: Element | None):
        self.tag = tag
        self.classes = classes
        self.children: list = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", (), None)
        self.open = [self.root]
        self.text: list[str] = []

    def _flush(self) -> None:
        if self.text:
            self.open[-1].children.append("".join(self.text))
            self.text = []

    def handle_starttag(self, tag, attrs):
        self._flush()
        classes: tuple[str, ...] = ()
        for name, value in attrs:
            if name == "class" and value:
                classes = tuple(value.split())
        node = Element(tag, classes, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return

    def handle_data(self, data):
        self.text.append(data)

    def handle_comment(self, data):
        self._flush()
        self.open[-1].children.append(data)


def parse(html: str) -> Element:
    """Build the document tree of a page."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    builder._flush()
    return builder.root


def _descendants(node: Element):
    stack = list(reversed(node.children))
    while stack:
        child = stack.pop()
        if isinstance(child, Element):
            yield child
            stack.extend(reversed(child.children))


def find_all(node: Element, tag: str, cls: str | None = None) -> list[Element]:
    """Descendants with this tag (and class token), in document order."""
    return [d for d in _descendants(node) if d.tag == tag and (cls is None or cls in d.classes)]


def find(node: Element | None, tag: str) -> Element | None:
    """First descendant with this tag, or None."""
    if node is None:
        return None
    for d in _descendants(node):
        if d.tag == tag:
            return d
    return None


class NotRendered(Exception):
    """The page lacks an element that a fully rendered page has."""


def only_string(node: Element | None) -> str:
    """The single text inside an element, following single-child chains."""
    while node is not None:
        if len(node.children) != 1:
            break
        child = node.children[0]
        if isinstance(child, str):
            return child
        node = child
    raise NotRendered()


def _clean(text: str) -> str:
    return text.strip().replace(",", "")


def _svg_parent(root: Element, icon: str) -> Element | None:
    svgs = find_all(root, "svg", icon)
    return svgs[0].parent if svgs else None


def read_counters(html: str) -> tuple[bool, list[str | None]]:
    """``(complete, texts)``: nine counter texts, or all None when not fully rendered."""
    root = parse(html)
    try:
        values: list[str] = []
        li = find_all(root, "li", "commits")
        values.append(_clean(only_string(find(find(li[0], "a"), "span"))) if li else "0")
        for icon in ("octicon-git-branch", "octicon-tag", "octicon-organization"):
            parent = _svg_parent(root, icon)
            values.append(_clean(only_string(find(parent, "span"))) if parent is not None else "0")
        for icon in ("octicon-issue-opened", "octicon-git-pull-request"):
            parent = _svg_parent(root, icon)
            counters = find_all(parent, "span", "Counter") if parent is not None else []
            values.append(_clean(only_string(counters[0])) if counters else "0")
        uls = find_all(root, "ul", "pagehead-actions")
        social = find_all(uls[0], "a", "social-count") if uls else []
        for k in range(3):
            values.append(_clean(only_string(social[k])) if k < len(social) else "0")
        return True, values
    except NotRendered:
        return False, [None] * len(FIELDS)
