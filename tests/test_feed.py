"""The revision feed: exactly once across stops, restarts and batch sizes."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from linkrank.plans.catalog import table_path
from linkrank.streaming import feed


def deliver(spark, small, parts: int) -> tuple[str, list]:
    """Split the feed, in row order, into ``parts`` delivered files."""
    table = pq.read_table(table_path(small, "page_edits"))
    folder = tempfile.mkdtemp(prefix="linkrank-feed-")
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:04d}.parquet"))
    return folder, table.to_pylist()


def test_landing_is_exactly_once_across_restarts(spark, small):
    source, rows = deliver(spark, small, 6)
    out = tempfile.mkdtemp(prefix="linkrank-landing-")
    # Stop after two files, then restart from the checkpoint and take the rest.
    feed.land_revisions(spark, source, f"{out}/t", f"{out}/c", files_per_batch=1,
                        trigger={"availableNow": True})
    first = spark.read.parquet(f"{out}/t").count()
    feed.land_revisions(spark, source, f"{out}/t", f"{out}/c", files_per_batch=2)
    landed = spark.read.parquet(f"{out}/t").collect()
    assert len(landed) == first
    assert sorted(r.rev_id for r in landed) == sorted({r["rev_id"] for r in rows})


def test_landing_resumes_after_partial_delivery(spark, small):
    source, rows = deliver(spark, small, 4)
    out = tempfile.mkdtemp(prefix="linkrank-landing-")
    later = [name for name in sorted(os.listdir(source))][2:]
    hidden = tempfile.mkdtemp(prefix="linkrank-later-")
    for name in later:
        os.rename(os.path.join(source, name), os.path.join(hidden, name))
    feed.land_revisions(spark, source, f"{out}/t", f"{out}/c", files_per_batch=1)
    for name in later:
        os.rename(os.path.join(hidden, name), os.path.join(source, name))
    feed.land_revisions(spark, source, f"{out}/t", f"{out}/c", files_per_batch=1)
    landed = [r.rev_id for r in spark.read.parquet(f"{out}/t").collect()]
    assert len(landed) == len(set(landed)) == len({r["rev_id"] for r in rows})


def expected_current(rows):
    best = {}
    for r in rows:
        if r["op"] != "delete" and r["text"] is None:
            continue
        key = (r["ts"], r["rev_id"])
        if r["title"] not in best or key > best[r["title"]][0]:
            best[r["title"]] = (key, r)
    return {t: (r["rev_id"], r["op"], None if r["op"] == "delete" else r["text"])
            for t, (_, r) in best.items()}


@pytest.mark.parametrize("parts,per_batch", [(1, None), (5, 1), (5, 3)])
def test_current_revisions_do_not_depend_on_batches(spark, small, parts, per_batch):
    source, rows = deliver(spark, small, parts)
    out = tempfile.mkdtemp(prefix="linkrank-current-")
    feed.track_current_revisions(spark, source, f"{out}/t", f"{out}/c", files_per_batch=per_batch)
    got = {r.title: (r.rev_id, r.op, r.text) for r in feed.current_revisions(spark, f"{out}/t").collect()}
    assert got == expected_current(rows)


def test_merge_replaces_touched_sources(spark):
    dump = spark.createDataFrame(
        [("A", 1, ["B"]), ("B", 1, ["C"]), ("Gone", 1, ["A"]), ("Dry", 1, ["A"])],
        "title string, out_degree int, links array<string>")
    current = spark.createDataFrame(
        [(" B ", 1, 10, None, "edit", "[[D]] [[D|x]] [[Category:Z]]"),
         ("Gone", 2, 11, None, "delete", None),
         ("Dry", 3, 12, None, "edit", "[[Help:x]] [[Dry]]"),
         ("New page", 4, 13, None, "create", "[[A]]")],
        "title string, page_id bigint, rev_id bigint, ts timestamp, op string, text string")
    merged = {r.title: list(r.links) for r in feed.merge_adjacency(dump, current).collect()}
    assert merged == {"A": ["B"], "B": ["D"], "New_page": ["A"]}


def test_feed_graph_jobs_match_model(spark, small):
    from linkrank.plans import feed_jobs
    from linkrank.plans.catalog import read_table
    from tests.model import LINK, Model, reason, report, target, trim

    rows = pq.read_table(table_path(small, "page_edits")).to_pylist()
    current = expected_current(rows)
    live = {}
    for title, (_, op, text) in current.items():
        src = trim(title).replace(" ", "_")
        if op == "delete":
            live.setdefault(src, set())
            continue
        links = {target(raw) for raw in LINK.findall(text)}
        live.setdefault(src, set()).update(d for d in links if reason(src, d) == "kept")
    feed_adj = {s: sorted(ls, key=lambda x: x.encode()) for s, ls in live.items() if ls}
    got = {r.title: list(r.links) for r in feed_jobs.edit_feed_adjacency(spark, small).collect()}
    assert got == feed_adj
    m = Model([r.xml for r in read_table(spark, small, "page_records").collect()])
    dump = {}
    for s, d in m.edges:
        dump.setdefault(s, set()).add(d)
    merged = {s: ls for s, ls in dump.items() if s not in live}
    merged.update({s: set(ls) for s, ls in feed_adj.items()})
    got = {r.title: set(r.links) for r in feed_jobs.merged_adjacency(spark, small).collect()}
    assert got == merged
    edges = {(s, d) for s, ls in merged.items() for d in ls}
    n, history = Model([]).ranks(edges=edges)
    expected = [(p, t) for k, p, t, _ in report(history, n, at=(8,))]
    assert sorted((r.position, r.title) for r in feed_jobs.edit_feed_top_pages(spark, small).collect()) == expected


def test_stored_tables_take_up_later_deliveries(spark, small):
    from linkrank.plans import feed_jobs

    delivered, _ = deliver(spark, small, 2)
    folder, out = (tempfile.mkdtemp(prefix=f"linkrank-{name}-") for name in ("tables", "stored"))
    os.symlink(table_path(small, "page_records"), table_path(folder, "page_records"))
    os.mkdir(table_path(folder, "page_edits"))
    merged, current = [], []
    for name in sorted(os.listdir(delivered)):
        os.rename(os.path.join(delivered, name), os.path.join(table_path(folder, "page_edits"), name))
        merged.append(feed_jobs.merged_adjacency(spark, folder, f"{out}/merged").collect())
        current.append(feed_jobs.edit_feed_latest_revision(spark, folder, f"{out}/current").collect())
    assert sorted(os.listdir(f"{out}/merged/adjacency")) == ["version=0", "version=1"]
    assert sorted(merged[0]) != sorted(merged[1]) == sorted(feed_jobs.merged_adjacency(spark, small).collect())
    assert {r.title: r.rev_id for r in current[1]} == {
        r.title: r.rev_id for r in feed_jobs.edit_feed_latest_revision(spark, small).collect()}
