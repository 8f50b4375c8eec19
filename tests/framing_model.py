"""A plain left-to-right scan implementing the record framing rule, used only by tests."""

from __future__ import annotations

START, END = "<page>", "</page>"


def frame(text: str):
    """[(char_start, byte_start, xml)] of one whole file, scanned left to right."""
    out = []
    at = 0
    while True:
        s = text.find(START, at)
        if s < 0:
            return out
        e = text.find(END, s + len(START))
        byte_start = len(text[:s].encode("utf-8"))
        if e < 0:
            out.append((s, byte_start, text[s:] + END))
            return out
        out.append((s, byte_start, text[s:e + len(END)]))
        at = e + len(END)


def ends_properly(text: str) -> bool:
    e = text.rfind(END)
    return e >= 0 and "</mediawiki>" in text[e + len(END):]
