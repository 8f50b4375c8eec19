"""Full-history jobs and the audit of stored runs against plain loops."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from datetime import datetime

import pytest

from linkrank.plans import history_jobs as H
from linkrank.plans.catalog import read_table
from tests.model import LINK, Model, reason, target, trim


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    files = defaultdict(dict)
    for r in read_table(spark, folder, "history_chunks").collect():
        files[r.dump_name][r.chunk_no] = r.data
    return folder, {name: "".join(parts[k] for k in sorted(parts)) for name, parts in files.items()}


def revision(node):
    """(id, time, text) of a usable revision element, else None."""
    values = [node.find(name) for name in ("id", "timestamp", "text")]
    if any(v is None for v in values):
        return None
    number, time, text = (trim("".join(v.itertext())) for v in values)
    return int(number), datetime.strptime(time, "%Y-%m-%dT%H:%M:%SZ"), text


def histories(files):
    found = defaultdict(set)
    for text in files.values():
        for xml in re.findall(r"<page>.*?</page>|<page>.*\Z", text, re.S):
            try:
                page = ET.fromstring(xml if xml.endswith("</page>") else xml + "</page>")
            except ET.ParseError:
                continue
            if page.find("title") is not None:
                title = trim("".join(page.find("title").itertext())).replace(" ", "_")
                found[title] |= {revision(r) for r in page.findall("revision")} - {None}
    return {t: sorted(((ts, i, x) for i, ts, x in rs), key=lambda r: (r[0], r[1], r[2].encode())) for t, rs in found.items()}


def links(title, text):
    return {d for d in map(target, LINK.findall(text)) if reason(title, d) == "kept"}


def test_revision_extraction(spark, case):
    folder, files = case
    expected = []
    for name, text in files.items():
        for match in re.finditer(r"<revision>.*?</revision>", text, re.S):
            try:
                node = ET.fromstring(match[0])
            except ET.ParseError:
                continue
            user = node.find("contributor/username")
            if found := revision(node):
                expected.append((name, len(text[:match.start()].encode()), *found[:2],
                                 None if user is None else trim("".join(user.itertext())), found[2]))
    got = [tuple(r) for r in H.revision_extraction(spark, folder).collect()]
    assert sorted(got, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_link_history(spark, case):
    folder, files = case
    expected = []
    for title, revisions in histories(files).items():
        open_spans = {}
        for ts, _, text in revisions:
            now = links(title, text)
            for dst in open_spans.keys() - now:
                added, count = open_spans.pop(dst)
                expected.append((title, dst, added, ts, count))
            for dst in now:
                added, count = open_spans.get(dst, (ts, 0))
                open_spans[dst] = (added, count + 1)
        expected += [(title, dst, added, None, count) for dst, (added, count) in open_spans.items()]
    got = [tuple(r) for r in H.link_history(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_monthly_ranks(spark, case):
    folder, files = case
    pages = histories(files)
    months = sorted({(ts.year, ts.month) for rs in pages.values() for ts, _, _ in rs})
    expected = {}
    at = months[0]
    while at <= months[-1]:
        edges = set()
        for title, revisions in pages.items():
            standing = [text for ts, _, text in revisions if (ts.year, ts.month) <= at]
            if standing:
                edges |= {(title, d) for d in links(title, standing[-1])}
        n, history = Model([]).ranks(edges=edges)
        expected |= {(at, t): (r, r >= 5 / n) for t, r in history.get(8, {}).items()}
        at = (at[0] + at[1] // 12, at[1] % 12 + 1)
    got = {((r.month.year, r.month.month), r.title): (r.rank, r.in_report) for r in H.monthly_ranks(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == pytest.approx(v[0], rel=1e-9) and got[k][1] == v[1] for k, v in expected.items())
