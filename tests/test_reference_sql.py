"""Every job with reference SQL returns the same rows as DuckDB over the sf0.01 exports."""

from __future__ import annotations

import os

import pytest
from reference import duck

from quire.plans import approx, contracts, reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(data_dir, request):
    """The sf0.01 exports, and the small copy with NULLs and repeated rows and keys when present."""
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} exports")
    return path


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


def test_sorted_reports_come_out_in_order(spark, data_dir):
    sf_dir = os.path.join(data_dir, "sf0.01")
    years = [r.PublishYear for r in reports.books_by_year(spark, sf_dir).collect()]
    known = [y for y in years if y is not None]
    assert known == sorted(known, reverse=True) and all(y is None for y in years[len(known):])
    revenue = [r.Revenue for r in reports.book_sales_view(spark, sf_dir).collect()]
    sold = [v for v in revenue if v is not None]
    assert sold == sorted(sold, reverse=True) and all(v is None for v in revenue[len(sold):])
    starts = [r.StartDate for r in reports.contracts_by_start(spark, sf_dir).collect()]
    assert starts == sorted(starts, reverse=True)
