"""Each integrity check finds exactly the faults injected for it; the load splits rows accordingly."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from quire.plans import quality
from quire.sources.tables import Tables

D1 = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def faulty(tmp_path_factory, spark):
    from quire.sources.tables import SPECS

    tables = {
        "authors": [
            (1, "Ann", "ann@x.example", None, "Ukraine"),
            (2, "Bob", "ANN@x.example ", None, "Poland"),  # clashes with author 1 under the loose comparison
            (3, None, " ann@x.example", None, None),  # leading space counts: no clash; NULL name
            (4, "N" * 201, None, None, None),  # too long
        ],
        "employees": [(1, "Eve", "Editor", "eve@x.example"), (2, "Max", "Manager", None)],
        "books": [
            (1, "A", "G", "isbn-1", 2020),
            (2, "B", None, "ISBN-1", 1899),  # ISBN clash and year out of range
            (3, "C", None, "isbn-3", 0),
        ],
        "book_orders": [(1, D1, "Shop", "New"), (2, None, "Shop", "shipped")],
        "order_item": [
            (1, 1, 3, 1, D("0.00")),
            (1, 1, 3, 1, D("0.00")),  # exact repeat: one violation row at most
            (2, 1, 9, 0, D("-0.01")),  # unknown book, bad quantity and price
            (3, 7, 1, None, D("1.00")),  # unknown order, NULL quantity
        ],
        "author_book": [(1, 1, 1), (1, 1, 1), (5, 2, 1)],  # repeated pair; unknown author
        "employee_book": [(1, 1, "Edit"), (2, 3, "Cook")],
        "contracts": [
            (1, 1, None, "Author", D1, None),
            (2, 1, 1, "Author", D1, None),  # both owners: single owner and type
            (3, None, None, "Author", D1, None),  # no owner
            (4, None, 1, "Author", D1, dt.date(2024, 1, 1)),  # wrong type and end before start
            (5, 99, None, "Author", D1, D1),  # unknown author; equal dates pass
        ],
    }
    root = str(tmp_path_factory.mktemp("faulty"))
    for name, spec in SPECS.items():
        spark.createDataFrame(tables.get(name, []), spec.schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def _keys(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_not_null(spark, faulty):
    got = _keys(quality.check_not_null(spark, faulty), "table_name", "row_key", "column_name")
    assert got == [("authors", "3", "Name"), ("book_orders", "2", "OrderDate"), ("order_item", "3", "Quantity")]


def test_primary_key(spark, faulty):
    got = _keys(quality.check_primary_key(spark, faulty), "table_name", "row_key", "column_name")
    assert got == [("author_book", "1|1", "AuthorID|BookID"), ("order_item", "1", "OrderItemID")]


def test_unique_compares_loosely(spark, faulty):
    got = _keys(quality.check_unique(spark, faulty), "table_name", "row_key", "column_name")
    assert got == [("authors", "1", "Email"), ("authors", "2", "Email"), ("books", "1", "ISBN"), ("books", "2", "ISBN")]


def test_foreign_key(spark, faulty):
    got = _keys(quality.check_foreign_key(spark, faulty), "table_name", "row_key", "column_name")
    assert got == [
        ("author_book", "5|2", "AuthorID"), ("contracts", "5", "AuthorID"),
        ("order_item", "2", "BookID"), ("order_item", "3", "OrderID"),
    ]


def test_predicate_enum_and_domain(spark, faulty):
    assert _keys(quality.check_predicate(spark, faulty), "row_key", "column_name") == [("2", "Quantity"), ("2", "UnitPrice")]
    assert _keys(quality.check_enum(spark, faulty), "table_name", "row_key", "column_name") == [
        ("book_orders", "2", "Status"), ("employee_book", "2|3", "Task"), ("employees", "2", "Role"),
    ]
    assert _keys(quality.check_type_domain(spark, faulty), "table_name", "row_key", "column_name") == [
        ("authors", "4", "Name"), ("books", "2", "PublishYear"),
    ]


def test_contract_rules_and_messages(spark, faulty):
    single = quality.check_single_owner(spark, faulty).collect()
    assert sorted(r.row_key for r in single) == ["2", "3"]
    assert {r.message for r in single} == {"Exactly one of AuthorID or EmployeeID must be set"}
    assert _keys(quality.check_owner_type(spark, faulty), "row_key") == [("2",), ("4",)]
    assert _keys(quality.check_date_order(spark, faulty), "row_key") == [("4",)]


def test_audits(spark, faulty):
    assert _keys(quality.check_book_has_author(spark, faulty), "BookID") == [(3,)]
    assert quality.check_order_has_items(spark, faulty).count() == 0


def test_summary_counts_every_check(spark, faulty):
    summary = {(r.table_name, r.rule): r.violations for r in quality.data_quality_summary(spark, faulty).collect()}
    assert summary[("authors", "unique")] == 2
    assert summary[("contracts", "owner_type")] == 2
    assert sum(summary.values()) == 3 + 2 + 4 + 4 + 2 + 3 + 2 + 2 + 2 + 1


def test_load_accepts_clean_rows_only(spark, faulty):
    counts = {r.table_name: r for r in quality.load_publisher_tables(spark, faulty).collect()}
    assert counts["order_item"].rows_read == 4
    # The exact repeat is dropped; lines 2 and 3 break rules or refer to rejected parents.
    assert (counts["order_item"].rows_accepted, counts["order_item"].rows_rejected) == (1, 2)
    assert (counts["authors"].rows_accepted, counts["authors"].rows_rejected) == (0, 4)
    # Author 1 is rejected (e-mail clash), so its bridge row and contracts go too.
    assert counts["author_book"].rows_accepted == 0
    assert counts["contracts"].rows_accepted == 0


def test_rows_stay_in_place_when_rejected_ones_are_few(spark, make_root):
    root = make_root(authors=[(i, f"Author {i}", None, None, None) for i in (1, 2, 2)])
    accepted, rejected = quality.split_valid(Tables.of(spark, root), "authors", {})
    assert [r["AuthorID"] for r in accepted.collect()] == [1]
    assert [r["AuthorID"] for r in rejected.collect()] == [2, 2]
    assert "hashpartitioning" not in accepted._jdf.queryExecution().executedPlan().toString()
