"""Page jobs against a direct Python reading of the same stored pages."""

import json
from collections import defaultdict

import pytest

from rentgrid.operators import crawl as cr
from rentgrid.sources import pages as pg
from rentgrid.sources.tables import read_table
from tests.compare import assert_same_rows


def _doc(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def _edges(doc):
    if not isinstance(doc, dict):
        return None
    data = doc.get("data")
    conn = data.get("rentalListings") if isinstance(data, dict) else None
    edges = conn.get("edges") if isinstance(conn, dict) else None
    return edges if isinstance(edges, list) else None


def _num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def _el(arr, i):
    return _num(arr[i]) if isinstance(arr, list) and len(arr) > i else None


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _flat(node):
    node = node or {}
    addr = node.get("address") if isinstance(node.get("address"), dict) else {}
    ic = node.get("imagesCount")
    return (
        _text(node.get("name")), _text(addr.get("street")), _text(addr.get("postalCode")),
        _el(node.get("location"), 0), _el(node.get("location"), 1),
        _el(node.get("rentRange"), 0), _el(node.get("rentRange"), 1),
        _el(node.get("bedsRange"), 0), _el(node.get("bedsRange"), 1),
        _el(node.get("bathsRange"), 0), _el(node.get("bathsRange"), 1),
        _el(node.get("sizeRange"), 0), _el(node.get("sizeRange"), 1),
        _text(node.get("created")), _text(node.get("modified")), _text(node.get("highlightStatus")),
        int(ic) if _num(ic) is not None else None, _text(node.get("type")),
        node.get("verified") if isinstance(node.get("verified"), bool) else None,
    )


@pytest.fixture(scope="module")
def pages(spark, odd_dir):
    return read_table(spark, odd_dir, "listing_pages")


@pytest.fixture(scope="module")
def page_rows(pages):
    return [r.asDict() for r in pages.collect()]


def _chosen(page_rows):
    chosen = {}
    for p in page_rows:
        if _edges(_doc(p["body"])) is None:
            continue
        k = (p["crawl_id"], p["batch_num"])
        if k not in chosen or p["page_id"] < chosen[k]["page_id"]:
            chosen[k] = p
    return chosen


def test_validate(pages, page_rows):
    want = []
    for p in page_rows:
        doc = _doc(p["body"])
        if doc is None:
            want.append((p["page_id"], p["crawl_id"], p["batch_num"], p["http_status"], "invalid_json"))
        elif _edges(doc) is None:
            want.append((p["page_id"], p["crawl_id"], p["batch_num"], p["http_status"], "no_listings"))
    got = [tuple(r) for r in pg.validate_search_pages(pages).collect()]
    assert want and sorted(got) == sorted(want)


def test_ingest(pages, page_rows):
    chosen = _chosen(page_rows)
    by_crawl = defaultdict(set)
    for c, b in chosen:
        by_crawl[c].add(b)
    last = defaultdict(int)
    for p in page_rows:  # broken pages too show how far a crawl went
        last[p["crawl_id"]] = max(last[p["crawl_id"]], p["batch_num"])
    complete = {c for c, bs in by_crawl.items() if bs == set(range(1, last[c] + 1))}
    first = {}
    for (c, b), p in sorted(chosen.items()):
        if c not in complete:
            continue
        for pos, edge in enumerate(_edges(_doc(p["body"]))):
            node = edge.get("node") if isinstance(edge, dict) else None
            lid = _text((node or {}).get("id"))
            if lid is not None and (c, lid) not in first:
                first[(c, lid)] = (c, p["run_id"], lid, *_flat(node))
    got = [tuple(r) for r in cr.ingest_search_pages(pg.scan_pages(pages)).collect()]
    assert len(first) > 100
    assert_same_rows(got, list(first.values()))


def test_audit_running_counts(pages, page_rows):
    chosen = _chosen(page_rows)
    seen = defaultdict(set)
    want = []
    for (c, b), p in sorted(chosen.items()):
        edges = _edges(_doc(p["body"]))
        ids = {_text((e.get("node") or {}).get("id")) for e in edges if isinstance(e, dict) and isinstance(e.get("node"), dict)}
        ids.discard(None)
        new = ids - seen[c]
        seen[c] |= ids
        want.append((c, b, p["page_id"], len(edges), len(new), len(seen[c])))
    got = [
        (r.crawl_id, r.batch_num, r.page_id, r.rows_returned, r.new_unique, r.running_unique)
        for r in cr.page_audit(pg.scan_pages(pages)).collect()
    ]
    assert sorted(got) == sorted(want)


# Bodies made up for these tests, each with one oddity.
def _page(edges):
    return json.dumps({"data": {"rentalListings": {"edges": edges}}})


ODD_BODIES = {
    '{"data":[]}': "no_listings", '{"data":"x"}': "no_listings", "[]": "no_listings", '{"data":{"rentalListings":{"edges":{}}}}': "no_listings",
    _page([]) + " tail": "invalid_json", _page([]) + "," + _page([]): "invalid_json", "{'data':1}": "invalid_json", "": "invalid_json", '{"data":': "invalid_json",
    _page([]): None, _page([{"node": {"id": "1", "rentRange": 5, "address": "text", "location": {"a": 1}, "imagesCount": "3"}}]): None,
}


def _pages_of(spark, bodies):
    rows = [(i, c, 1, b, 200, body) for i, (c, b, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id long, crawl_id long, run_id long, batch_num int, http_status int, body string")


def test_odd_bodies_are_judged_by_syntax_and_edges_alone(spark):
    found = pg.parse_pages(_pages_of(spark, [(1, 1, body) for body in ODD_BODIES])).orderBy("page_id").collect()
    assert [r.problem for r in found] == list(ODD_BODIES.values())


def test_an_odd_field_is_null_and_keeps_its_listing(spark):
    body = next(b for b in ODD_BODIES if "rentRange" in b)
    row = cr.ingest_search_pages(pg.scan_pages(_pages_of(spark, [(1, 1, body)]))).first()
    assert row.listing_id == "1" and row.rent_min is row.street is row.longitude is row.images_count is None


def test_a_crawl_whose_last_page_is_broken_is_left_out(spark):
    good = lambda i: _page([{"node": {"id": str(i)}}])
    pages = [(1, 1, good(1)), (1, 2, good(2)), (1, 3, "{"), (2, 1, good(1))]
    found = lambda rows: {r.crawl_id for r in cr.ingest_search_pages(pg.scan_pages(_pages_of(spark, rows))).collect()}
    assert found(pages) == {2} and found([*pages, (1, 3, good(3))]) == {1, 2}


def test_odd_but_valid_bodies(spark):
    # Bodies made up for this test: a repeated key is valid, text after the document isn't.
    good = '{"data": {"rentalListings": {"edges": []}}}'
    bodies = {good: None, good[:-1] + ', "a": 1, "a": 2}': None, good + "] x": "invalid_json", good + " x": "invalid_json", good + ",1": "invalid_json", " " + good + "\n": None, "3": "no_listings", "": "invalid_json"}
    rows = [(i, 1, 1, 1, 200, body) for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, crawl_id long, run_id long, batch_num int, http_status int, body string")
    assert [r.problem for r in pg.parse_pages(pages).orderBy("page_id").collect()] == [*bodies.values()]
