"""Bulk changes, lookups and contract rules on small tables built by the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from quire.operators.changes import apply_defaults, delete_where, remap_key, update_where
from quire.plans import changes, contracts
from quire.sources.store import TableStore
from quire.sources.tables import BOOK_ORDERS

D1 = dt.date(2025, 1, 1)
T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def _store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_update_and_delete_treat_null_conditions_as_false(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "k int, s string")
    updated = update_where(df, F.col("s") == "a", {"s": F.lit("z")})
    assert sorted(tuple(r) for r in updated.collect()) == [(1, "z"), (2, None), (3, "b")]
    kept = delete_where(df, F.col("s") != "a")
    assert sorted(r.k for r in kept.collect()) == [1, 2]


def test_defaults_fill_only_omitted_columns(spark):
    omitted = spark.createDataFrame([(1, D1, "x")], "OrderID bigint, OrderDate date, ClientName string")
    explicit = spark.createDataFrame([(2, D1, "y", None)], "OrderID bigint, OrderDate date, ClientName string, Status string")
    rows = {r.OrderID: r.Status for r in apply_defaults(omitted, BOOK_ORDERS).unionByName(apply_defaults(explicit, BOOK_ORDERS)).collect()}
    assert rows == {1: "New", 2: None}


def test_key_remap_leaves_unmapped_values(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id int, BookID bigint")
    mapping = spark.createDataFrame([(10, 99)], "old bigint, new bigint")
    assert sorted(tuple(r) for r in remap_key(df, "BookID", mapping).collect()) == [(1, 99), (2, 20), (3, None)]


def test_delete_cascade_and_restrict(spark, make_root, tmp_path):
    root = make_root(
        books=[(1, "A", None, "i1", None), (2, "B", None, "i2", None), (3, "C", None, "i3", 2020)],
        book_orders=[(1, dt.date(2020, 1, 1), "Shop", "canceled "), (2, dt.date(2020, 1, 1), "Shop", None), (3, dt.date(2022, 1, 1), "Shop", "Canceled")],
        order_item=[(1, 1, 1, 1, D("1.00")), (1, 1, 1, 1, D("1.00")), (2, 2, 3, 1, D("1.00")), (3, 3, 1, 1, D("1.00")), (4, 9, 3, 1, D("1.00"))],
        author_book=[(1, 2, 1), (1, 3, 1)],
    )
    store = _store(spark, tmp_path)
    lines = changes.delete_cascade(spark, root, before=dt.date(2021, 1, 1), store=store)
    # Order 1 (canceled, loosely compared) goes with its two stored rows; a NULL status stays; orphans stay.
    assert sorted(r.OrderItemID for r in lines.collect()) == [2, 3, 4]
    verdict = {r.BookID: (r.blocking_lines, r.blocked) for r in changes.delete_restrict(spark, root, store=store).collect()}
    assert verdict == {1: (3, True), 2: (0, False)}
    assert sorted(r.BookID for r in store.read("books").collect()) == [1, 3]
    assert sorted(r.BookID for r in store.read("author_book").collect()) == [3]


def test_order_changes_take_the_latest_status_and_any_delete(spark, make_root, tmp_path):
    root = make_root(
        book_orders=[(1, D1, "a", "New"), (2, D1, "b", "New"), (3, D1, "c", "New"), (4, D1, "d", "New")],
        order_item=[(1, 1, 1, 1, D("1.00")), (2, 2, 1, 1, D("1.00"))],
        order_changes=[
            (10, 1, "status", "Completed", T0 + dt.timedelta(hours=2), T0 + dt.timedelta(days=3)),
            (11, 1, "status", "Canceled", T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=1)),
            (12, 2, "delete", None, T0, T0),
            (13, 2, "status", "Completed", T0 + dt.timedelta(hours=5), T0 + dt.timedelta(hours=5)),
            (14, 3, "status", "Shipped", T0, T0),  # unknown status: ignored
            (15, 4, "status", "InProgress", T0, T0),
            (16, 4, "status", "Completed", T0, T0),  # same time: the higher ChangeID wins
            (16, 4, "status", "Completed", T0, T0 + dt.timedelta(days=1)),  # delivered twice
            (17, 77, "delete", None, T0, T0),  # unknown order: ignored
        ],
    )
    store = _store(spark, tmp_path)
    orders = {r.OrderID: r.Status for r in changes.apply_order_changes(spark, root, store=store).collect()}
    assert orders == {1: "Completed", 3: "New", 4: "Completed"}
    assert sorted(r.OrderItemID for r in store.read("order_item").collect()) == [1]
    assert sorted(r.ChangeID for r in store.read("order_changes_ignored").collect()) == [14, 17]


def test_line_lookup_outcomes_and_idempotent_append(spark, make_root, tmp_path):
    day = dt.date(2025, 3, 1)
    root = make_root(
        books=[(1, "A", None, "978-1", 2020), (2, "B", None, "978-2", 2020), (3, "B2", None, "978-2 ", 2020)],
        book_orders=[(1, day, "Shop", "New"), (2, day, "Big Shop", "New"), (3, day, "big shop ", "New")],
        order_item=[(50, 1, 1, 1, D("1.00"))],
        line_requests=[
            (1, "SHOP", day, "978-1", 2, D("3.00"), T0),  # matched (client compared loosely)
            (2, "Big Shop", day, "978-1", 1, D("3.00"), T0),  # two candidate orders
            (3, "Shop", day, "978-2", 1, D("3.00"), T0),  # two candidate books
            (4, "Nobody", day, "978-1", 1, D("3.00"), T0),
            (5, "Shop", day, "978-1", 0, D("3.00"), T0 + dt.timedelta(seconds=1)),  # invalid quantity
            (6, "Shop", day, "978-1", 1, D("0.00"), T0 - dt.timedelta(seconds=1)),  # matched, arrived first
        ],
    )
    store = _store(spark, tmp_path)
    out = {r.RequestID: (r.outcome, r.OrderID, r.BookID) for r in changes.insert_lines_by_lookup(spark, root, store=store).collect()}
    assert out == {
        1: ("matched", 1, 1), 2: ("ambiguous", None, None), 3: ("ambiguous", None, None),
        4: ("unmatched", None, None), 5: ("invalid", 1, 1), 6: ("matched", 1, 1),
    }
    lines = {r.RequestID: r.OrderItemID for r in store.appended("order_item_additions").collect()}
    assert lines == {6: 51, 1: 52}
    changes.insert_lines_by_lookup(spark, root, store=store)
    assert store.appended("order_item_additions").count() == 2


CONTRACT_CASES = [
    # AuthorEmail, EmployeeEmail, type, start, end, expected message
    ("a1@x.example", None, "Author", dt.date(2025, 6, 1), dt.date(2025, 12, 31), None),
    ("a1@x.example", "e1@x.example", "Author", dt.date(2025, 6, 1), None, "Exactly one of AuthorID or EmployeeID must be set"),
    ("a1@x.example", None, "Employee", dt.date(2025, 6, 1), None, "ContractType must match owner (Author/Employee)"),
    ("a1@x.example", None, "Author", dt.date(2025, 12, 1), dt.date(2025, 1, 1), "EndDate must be >= StartDate"),
    (None, None, "Author", dt.date(2025, 6, 1), None, "Exactly one of AuthorID or EmployeeID must be set"),
    (None, "e1@x.example", "Author", dt.date(2025, 12, 1), dt.date(2025, 1, 1), "ContractType must match owner (Author/Employee)"),
    (None, "E1@X.example ", "Employee", dt.date(2025, 6, 1), dt.date(2025, 6, 1), None),
    ("nobody@x.example", None, "Author", dt.date(2025, 6, 1), None, "Unknown owner"),
    ("twin@x.example", None, "Author", dt.date(2025, 6, 1), None, "Ambiguous owner"),
]


@pytest.fixture
def contract_root(make_root):
    requests = [(i + 1, a, e, k, s, end, T0 + dt.timedelta(minutes=i)) for i, (a, e, k, s, end, _) in enumerate(CONTRACT_CASES)]
    return make_root(
        authors=[(1, "A", "a1@x.example", None, None), (2, "T", "twin@x.example", None, None), (3, "U", "TWIN@x.example", None, None)],
        employees=[(1, "E", "Editor", "e1@x.example")],
        contracts=[(100, 1, None, "Author", D1, None)],
        contract_requests=requests,
    )


def test_guarded_insert_reports_the_first_broken_rule(spark, contract_root, tmp_path):
    store = _store(spark, tmp_path)
    verdicts = {r.RequestID: r for r in contracts.guarded_contract_insert(spark, contract_root, store=store).collect()}
    for i, case in enumerate(CONTRACT_CASES):
        assert verdicts[i + 1].message == case[-1], case
        assert verdicts[i + 1].accepted == (case[-1] is None)
    assert verdicts[7].EmployeeID == 1 and verdicts[7].AuthorID is None
    added = {r.RequestID: r.ContractID for r in store.appended("contracts_additions").collect()}
    assert added == {1: 101, 7: 102}
    contracts.guarded_contract_insert(spark, contract_root, store=store)
    assert store.appended("contracts_additions").count() == 2


def test_batch_is_all_or_nothing(spark, contract_root, tmp_path):
    store = _store(spark, tmp_path)
    row = contracts.load_batch(spark, contract_root, store=store).first()
    assert (row.requests, row.rejected, row.batch_accepted) == (9, 7, False)
    assert store.appended("contracts_additions") is None


def test_guarded_update_keeps_old_values_when_a_rule_fails(spark, make_root, tmp_path):
    root = make_root(
        contracts=[
            (1, None, 1, "Employee", dt.date(2025, 1, 1), None),
            (2, None, 1, "Employee", dt.date(2026, 6, 1), None),  # starts after as_of: untouched
            (3, 1, 1, "Employee", dt.date(2025, 1, 1), None),  # both owners: rejected
            (4, None, 1, "Employee", dt.date(2025, 9, 1), None),  # new end before start: rejected
            (5, 1, None, "Author", dt.date(2025, 1, 1), None),
        ],
    )
    rows = {
        r.ContractID: (r.EndDate, r.changed, r.message)
        for r in contracts.guarded_contract_update(
            spark, root, new_end=dt.date(2025, 6, 30), as_of=dt.date(2025, 12, 1), store=_store(spark, tmp_path)
        ).collect()
    }
    assert rows == {
        1: (dt.date(2025, 6, 30), True, None),
        2: (None, False, None),
        3: (None, False, "Exactly one of AuthorID or EmployeeID must be set"),
        4: (None, False, "EndDate must be >= StartDate"),
        5: (None, False, None),
    }


def test_close_contracts_fails_without_writing_on_an_ambiguous_email(spark, make_root, tmp_path):
    root = make_root(
        employees=[(1, "E", "Editor", "e@x.example"), (2, "F", "Editor", "E@X.example")],
        contracts=[(1, None, 1, "Employee", D1, None)],
    )
    store = _store(spark, tmp_path)
    with pytest.raises(ValueError):
        contracts.close_employee_contracts(spark, root, email="e@x.example", store=store)
    assert not store.exists("contracts")


def test_a_valid_batch_is_appended_whole_and_only_once(spark, make_root, tmp_path):
    root = make_root(
        authors=[(1, "A", "a@x.example", None, None)],
        employees=[(1, "E", "Editor", "e@x.example")],
        contracts=[(7, 1, None, "Author", D1, None)],
        contract_requests=[
            (1, "a@x.example", None, "Author", D1, None, T0),
            (2, None, "e@x.example", "Employee", D1, D1, T0 - dt.timedelta(hours=1)),
        ],
    )
    store = _store(spark, tmp_path)
    row = contracts.load_batch(spark, root, store=store).first()
    assert (row.requests, row.rejected, row.batch_accepted) == (2, 0, True)
    contracts.load_batch(spark, root, store=store)
    added = {r.RequestID: r.ContractID for r in store.appended("contracts_additions").collect()}
    assert added == {2: 8, 1: 9}


def test_updates_and_deletes_match_every_spelling_of_a_client(spark, make_root, tmp_path):
    # Made-up client names with case, accent and trailing-space variants.
    names = ["Café Books", "CAFE BOOKS  ", " Cafe Books", "Cafe Booksellers", "cafe books"]
    day, other = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    rows = [(i, other if i == 5 else day, name, "canceled ") for i, name in enumerate(names, 1)]
    root = make_root(book_orders=[*rows, (6, None, "Cafe Books", None)])
    store = TableStore(spark, str(tmp_path))
    updated = changes.update_order_status(spark, root, "cafe books", day, "Completed", store).collect()
    assert {r.OrderID for r in updated if r.Status == "Completed"} == {1, 2} and len(updated) == 6
    left = changes.delete_orders_where(spark, root, "cafe books", store).collect()
    assert {r.OrderID for r in left} == {3, 4, 6}
