"""Lenient HTML scanning for stored pages, run inside Arrow batches on the workers.

A small stack of open elements sits on top of the standard library's tokenizer:
unclosed tags nest, an end tag closes everything back to its most recent match,
stray end tags are ignored and void tags never open. Character references are
decoded in text and attribute values.
"""

from __future__ import annotations

from html.parser import HTMLParser

# HTML void elements: they never have content or an end tag.
VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
     "param", "source", "track", "wbr"]
)


class _StopScan(Exception):
    pass


class _Scanner(HTMLParser):
    """Keeps the stack of open elements and calls hooks as they open and close."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.stack: list[list] = []  # [tag, element state]

    def on_open(self, tag, attrs):
        return None

    def on_close(self, tag, state, end_offset):
        pass

    def on_text(self, data):
        pass

    def handle_starttag(self, tag, attrs):
        state = self.on_open(tag, attrs)
        if tag in VOID_TAGS:
            self.on_close(tag, state, None)
        else:
            self.stack.append([tag, state])

    def handle_startendtag(self, tag, attrs):
        state = self.on_open(tag, attrs)
        self.on_close(tag, state, None)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                while len(self.stack) > i:
                    t, state = self.stack.pop()
                    self.on_close(t, state, "end" if len(self.stack) == i else "implicit")
                return

    def handle_data(self, data):
        self.on_text(data)

    def scan(self, html: str) -> None:
        try:
            self.feed(html)
            self.close()
            while self.stack:
                t, state = self.stack.pop()
                self.on_close(t, state, "eof")
        except _StopScan:
            pass


class _FragmentScanner(_Scanner):
    def __init__(self, container: str, tag: str) -> None:
        super().__init__()
        self.container = container
        self.tag = tag
        self.inside = False
        self.open_targets: list[list[str]] = []
        self.texts: list[list[str]] = []

    def on_open(self, tag, attrs):
        if not self.inside:
            if tag == self.container:
                self.inside = True
                return "container"
            return None
        if tag == self.tag:
            buf: list[str] = []
            self.texts.append(buf)
            self.open_targets.append(buf)
            return buf
        return None

    def on_close(self, tag, state, how):
        if isinstance(state, str):
            raise _StopScan()
        if state is not None:
            # by identity: two open buffers may hold equal text
            self.open_targets[:] = [b for b in self.open_targets if b is not state]

    def on_text(self, data):
        for buf in self.open_targets:
            buf.append(data)


def scan_fragments(html: str | None, container: str = "div", tag: str = "span") -> list[str]:
    """Texts of every ``tag`` element inside the first ``container``, in start-tag order.

    Nested matches each give an entry, so inner text appears once per enclosing match.
    A page without the container gives an empty list.
    """
    if not html:
        return []
    scanner = _FragmentScanner(container, tag)
    if container in VOID_TAGS:
        return []
    scanner.scan(html)
    return ["".join(parts) for parts in scanner.texts]


class _AnchorScanner(_Scanner):
    def __init__(self, html: str) -> None:
        super().__init__()
        self.html = html
        self.line_starts = [0]
        pos = html.find("\n")
        while pos >= 0:
            self.line_starts.append(pos + 1)
            pos = html.find("\n", pos + 1)
        self.anchors: list[list] = []  # [start offset, end offset, href]

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def on_open(self, tag, attrs):
        if tag != "a":
            return None
        href = None
        for name, value in attrs:
            if name == "href":
                href = "" if value is None else value
                break
        start = self._offset()
        text = self.get_starttag_text() or ""
        anchor = [start, start + len(text), href]
        self.anchors.append(anchor)
        return anchor

    def on_close(self, tag, state, how):
        if state is None:
            return
        if how == "end":
            close = self.html.find(">", self._offset())
            state[1] = len(self.html) if close < 0 else close + 1
        elif how == "implicit":
            state[1] = self._offset()
        elif how == "eof":
            state[1] = len(self.html)


def scan_links(html: str | None, marker: str = "online") -> list[str]:
    """``href`` values of ``<a>`` elements whose markup contains ``marker``, in document order.

    The markup is the element's source from its start tag to where it closes, so both
    attributes and link text can match; the test is case-sensitive. Matching anchors
    without an ``href`` are skipped; a repeated link is listed each time.
    """
    if not html:
        return []
    scanner = _AnchorScanner(html)
    scanner.scan(html)
    out = []
    for start, end, href in scanner.anchors:
        if href is not None and marker in html[start:end]:
            out.append(href)
    return out
