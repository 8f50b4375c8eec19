"""A small, independent, single-process model of the run, used only as a test oracle.

It parses records with Python's ElementTree, finds links with Python's ``re``,
and ranks with plain loops over exact sets, so it shares no code with the Spark
implementation under test.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

BLANK = "".join(chr(c) for c in range(0x21))
LINK = re.compile(r"\[\[([^\n\r\x85\u2028\u2029]*?)\]\]")


def trim(s: str) -> str:
    return s.strip(BLANK)


def parse(xml: str):
    """(reason, title, text, redirect_to, revisions) of one record."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return ("malformed", None, None, None, 0)
    title = root.find("title")
    revisions = root.findall("revision")
    redirect = root.find("redirect")
    redirect_to = redirect.get("title") if redirect is not None else None
    text = revisions[0].find("text") if revisions else None
    if title is None or text is None:
        return ("incomplete", None, None, redirect_to, len(revisions))
    return (None, trim("".join(title.itertext())), trim("".join(text.itertext())),
            redirect_to, len(revisions))


def target(raw: str) -> str:
    pieces = [p for p in raw.split("[[") if p]
    last = pieces[-1] if pieces else ""
    return last.split("|", 1)[0].replace(" ", "_")


def reason(src: str, dst: str) -> str:
    if dst == "":
        return "empty"
    if ":" in dst:
        return "colon"
    if "#" in dst:
        return "section"
    if "\t" in dst:
        return "tab"
    if dst == src:
        return "self"
    return "kept"


class Model:
    def __init__(self, xmls: list[str]):
        self.parsed = [parse(x) for x in xmls]
        self.pages = [(t, x) for (r, t, x, _, _) in self.parsed if r is None]
        self.occurrences = [(t.replace(" ", "_"), raw) for t, x in self.pages for raw in LINK.findall(x)]
        self.normalized = [(s, raw, target(raw)) for s, raw in self.occurrences]
        self.kept = [(s, d) for s, _, d in self.normalized if reason(s, d) == "kept"]
        self.edges = set(self.kept)

    def ranks(self, iterations=8, damping=0.85, edges=None, sources=None, n=None,
              initial=None, start=0):
        edges = self.edges if edges is None else edges
        out_links = defaultdict(set)
        for s, d in edges:
            out_links[s].add(d)
        sources = set(out_links) if sources is None else set(sources)
        n = len(sources) if n is None else n
        if n == 0:
            return n, {}
        vertices = sources | {d for s, d in edges}
        r = {u: 1.0 / n for u in sources} if initial is None else dict(initial)
        history = {}
        for k in range(start + 1, iterations + 1):
            total = {v: 0.0 for v in vertices}
            for u in sources:
                links = out_links.get(u, ())
                for v in links:
                    total[v] += r[u] / len(links)
            r = {v: (1.0 - damping) / n + damping * total[v] for v in vertices}
            history[k] = dict(r)
        return n, history


def report(history, n, at=(1, 8), factor=5.0):
    rows = []
    for k in at:
        kept = [(t, v) for t, v in history[k].items() if v >= factor / n]
        kept.sort(key=lambda tv: (-float(f"{tv[1]:.11e}"), tv[0].encode("utf-8")))
        rows += [(k, i + 1, t, v) for i, (t, v) in enumerate(kept)]
    return rows


def counts(rows) -> Counter:
    return Counter(rows)
