"""Deep pages are found by counts: they equal slices of the sorted listing and hold few rows in any task."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from slotwise.operators import paging
from slotwise.plans import reports

DAY = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def made():
    """Rows made up for the test: quiet days, one crowded day, one crowded moment with far-apart ids, and repeated rows."""
    rng = random.Random(3)
    rows = [(DAY + dt.timedelta(days=rng.randrange(40), seconds=rng.randrange(86400)), i) for i in range(300)]
    rows += [(DAY + dt.timedelta(days=7, seconds=rng.randrange(86400)), 1000 + i) for i in range(400)]
    rows += [(DAY + dt.timedelta(days=20), rng.choice([1, -1]) * rng.getrandbits(rng.randrange(1, 62))) for _ in range(500)]
    rows += rows[::50] + [(dt.datetime(2026, 3, 9, 23, 59, 59, 999999), 5), (dt.datetime(1969, 12, 31, 23), 6)]
    return rows


@pytest.fixture(scope="module")
def listing(spark, made, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("paging") / "listing")
    spark.createDataFrame(made, "at timestamp_ntz, id long").repartition(5).write.parquet(path)
    return spark.read.parquet(path)


def test_deep_pages_are_slices_of_the_sorted_listing(listing, made, monkeypatch):
    monkeypatch.setattr(paging, "TOP_ROWS", 20)
    want = sorted(made, reverse=True)
    last = -(-len(want) // 25)
    for page in [1, 2, 9, 17, 18, 23, 24, 31, 40, last, last + 1]:
        rows = paging.paginate(listing, "at", "id", page, 25).orderBy("row_no").collect()
        first = (page - 1) * 25
        assert [(r["at"], r.id) for r in rows] == want[first:first + 25]
        assert [r.row_no for r in rows] == list(range(first + 1, first + 1 + len(rows)))
        assert {(r.total_rows, r.total_pages) for r in rows} <= {(len(want), last)}


def test_few_rows_are_skipped(listing, made):
    """Wherever the page starts, no more than the given number of rows lie between the range found and its first row."""
    want = sorted(made, reverse=True)
    for offset in range(0, len(want), 61):
        place = paging.find_place(listing, "at", "id", offset, 25, most=20)
        assert place.skip < 20 and place.total == len(want)
        assert place.rows.agg(F.max(F.struct("at", "id"))).first()[0] == want[offset - place.skip]


def test_the_range_reaches_the_scan(listing):
    rows = paging.find_place(listing, "at", "id", 1100, 25).rows
    text = rows._jdf.queryExecution().executedPlan().toString()
    pushed = text[text.index("PushedFilters"):].split("\n")[0]
    assert "GreaterThanOrEqual(at," in pushed and "LessThan(at," in pushed


def test_nothing_to_page_through(listing, monkeypatch):
    monkeypatch.setattr(paging, "TOP_ROWS", 20)
    assert paging.paginate(listing.limit(0), "at", "id", 9, 25).count() == 0


def test_both_listings_have_deep_pages(spark, sf_small, monkeypatch):
    """The reports give the same pages whether found by a top-k or by counts."""
    for job, key in ((reports.pending_orders_page, "order_id"), (reports.confirmed_deliveries_page, "delivery_at")):
        plain = [r[key] for r in job(spark, sf_small, page=3).collect()]
        with monkeypatch.context() as m:
            m.setattr(paging, "TOP_ROWS", 10)
            deep = [r[key] for r in job(spark, sf_small, page=3).collect()]
        assert len(plain) == 25 and deep == plain
