"""Declared schemas and integrity specs of the publisher's tables.

Every table is read with an explicit schema, never an inferred one, so a
load fails fast on a changed export instead of silently widening a type.
The specs also carry each table's keys, required columns, domains, length
limits and references; the integrity checks and the validated load are
generic over these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column types used by the publisher's tables, by their SQL names.
_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "DECIMAL(10,2)": T.DecimalType(10, 2),
}


def _parse(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(", "):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[kind.strip().upper()], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    ddl: str
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    max_lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return _parse(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# Domains of the enumerated columns, spelled exactly as the database stores them.
ROLES = ("Editor", "Proofreader", "Translator", "Designer")
ORDER_STATUSES = ("New", "InProgress", "Completed", "Canceled")
CONTRACT_TYPES = ("Author", "Employee")
TASKS = ("Edit", "Proofread", "Translate", "Design")

# Publication years the YEAR column type accepts, besides 0.
YEAR_RANGE = (1901, 2155)

AUTHORS = TableSpec(
    name="authors",
    ddl="AuthorID BIGINT, Name STRING, Email STRING, Phone STRING, Country STRING",
    key=("AuthorID",),
    required=("Name",),
    unique=("Email",),
    max_lengths={"Name": 200, "Email": 255, "Phone": 50, "Country": 100},
)

EMPLOYEES = TableSpec(
    name="employees",
    ddl="EmployeeID BIGINT, Name STRING, Role STRING, Email STRING",
    key=("EmployeeID",),
    required=("Name", "Role"),
    unique=("Email",),
    enums={"Role": ROLES},
    max_lengths={"Name": 200, "Email": 255},
)

BOOKS = TableSpec(
    name="books",
    ddl="BookID BIGINT, Title STRING, Genre STRING, ISBN STRING, PublishYear INT",
    key=("BookID",),
    required=("Title", "ISBN"),
    unique=("ISBN",),
    max_lengths={"Title": 300, "Genre": 100, "ISBN": 32},
)

BOOK_ORDERS = TableSpec(
    name="book_orders",
    ddl="OrderID BIGINT, OrderDate DATE, ClientName STRING, Status STRING",
    key=("OrderID",),
    required=("OrderDate", "ClientName", "Status"),
    enums={"Status": ORDER_STATUSES},
    max_lengths={"ClientName": 200},
    defaults={"Status": "New"},
)

CONTRACTS = TableSpec(
    name="contracts",
    ddl=(
        "ContractID BIGINT, AuthorID BIGINT, EmployeeID BIGINT, ContractType STRING, "
        "StartDate DATE, EndDate DATE"
    ),
    key=("ContractID",),
    required=("ContractType", "StartDate"),
    enums={"ContractType": CONTRACT_TYPES},
    foreign_keys=(
        ForeignKey("AuthorID", "authors", "AuthorID"),
        ForeignKey("EmployeeID", "employees", "EmployeeID"),
    ),
)

AUTHOR_BOOK = TableSpec(
    name="author_book",
    ddl="AuthorID BIGINT, BookID BIGINT, AuthorOrder INT",
    key=("AuthorID", "BookID"),
    required=("AuthorID", "BookID"),
    foreign_keys=(
        ForeignKey("AuthorID", "authors", "AuthorID"),
        ForeignKey("BookID", "books", "BookID"),
    ),
)

EMPLOYEE_BOOK = TableSpec(
    name="employee_book",
    ddl="EmployeeID BIGINT, BookID BIGINT, Task STRING",
    key=("EmployeeID", "BookID"),
    required=("EmployeeID", "BookID", "Task"),
    enums={"Task": TASKS},
    foreign_keys=(
        ForeignKey("EmployeeID", "employees", "EmployeeID"),
        ForeignKey("BookID", "books", "BookID"),
    ),
)

ORDER_ITEM = TableSpec(
    name="order_item",
    ddl=(
        "OrderItemID BIGINT, OrderID BIGINT, BookID BIGINT, Quantity INT, "
        "UnitPrice DECIMAL(10,2)"
    ),
    key=("OrderItemID",),
    required=("OrderID", "BookID", "Quantity", "UnitPrice"),
    foreign_keys=(
        ForeignKey("OrderID", "book_orders", "OrderID"),
        ForeignKey("BookID", "books", "BookID"),
    ),
)

ORDER_CHANGES = TableSpec(
    name="order_changes",
    ddl=(
        "ChangeID BIGINT, OrderID BIGINT, ChangeType STRING, NewStatus STRING, "
        "ChangedAt TIMESTAMP_NTZ, ReceivedAt TIMESTAMP_NTZ"
    ),
    key=("ChangeID",),
)

CONTRACT_REQUESTS = TableSpec(
    name="contract_requests",
    ddl=(
        "RequestID BIGINT, AuthorEmail STRING, EmployeeEmail STRING, ContractType STRING, "
        "StartDate DATE, EndDate DATE, ReceivedAt TIMESTAMP_NTZ"
    ),
    key=("RequestID",),
)

LINE_REQUESTS = TableSpec(
    name="line_requests",
    ddl=(
        "RequestID BIGINT, ClientName STRING, OrderDate DATE, ISBN STRING, Quantity INT, "
        "UnitPrice DECIMAL(10,2), ReceivedAt TIMESTAMP_NTZ"
    ),
    key=("RequestID",),
)

# The eight tables of the publisher's database, parents before children.
PUBLISHER_TABLES: tuple[TableSpec, ...] = (
    AUTHORS,
    EMPLOYEES,
    BOOKS,
    BOOK_ORDERS,
    CONTRACTS,
    AUTHOR_BOOK,
    EMPLOYEE_BOOK,
    ORDER_ITEM,
)

STAGED_TABLES: tuple[TableSpec, ...] = (ORDER_CHANGES, CONTRACT_REQUESTS, LINE_REQUESTS)

SPECS: dict[str, TableSpec] = {s.name: s for s in PUBLISHER_TABLES + STAGED_TABLES}


def table_path(root: str, name: str) -> str:
    """Location of one exported table under a folder of Parquet exports."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one exported table under its declared schema."""
    return spark.read.schema(SPECS[name].schema).parquet(table_path(root, name))


class Tables:
    """Lazily read publisher tables from a folder of Parquet exports or a catalog database.

    Attribute access (``t.books``) reads the table under its declared schema;
    nothing is scanned until an action runs, so column pruning and filter
    pushdown reach each scan. ``deduplicated`` marks tables known to hold no
    exact repeated rows (the clean output of the validated load), which lets
    the sales jobs skip their de-duplication shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        overrides: dict[str, DataFrame] | None = None,
        database: str | None = None,
        deduplicated: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.database = database
        self.deduplicated = deduplicated
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables") -> "Tables":
        """A table set from a folder of exports, or the given table set itself."""
        return source if isinstance(source, Tables) else cls(spark, source)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str, deduplicated: bool = True) -> "Tables":
        """The tables of a catalog database, such as one made by ``publish_clean_tables``."""
        return cls(spark, "", database=database, deduplicated=deduplicated)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SPECS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.database:
                table = self.spark.table(f"`{self.database}`.`{name}`")
                self._frames[name] = table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in SPECS[name].schema.fields])
            else:
                self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this table set with one table replaced."""
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.root, frames, self.database, self.deduplicated)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame], deduplicated: bool = False) -> "Tables":
        """A table set made of given DataFrames, for callers that hold no files."""
        return cls(spark, "", frames, deduplicated=deduplicated)
