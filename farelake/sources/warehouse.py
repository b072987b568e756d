"""A collection of tables and persisted view definitions under one root folder."""

from collections.abc import Iterable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.sources.catalog import TABLES
from farelake.sources.table import MissingTableError, Table, TableSpec

# An empty table whose commit metadata holds all view definitions under the table's own name.
_VIEWS = TableSpec("views", StructType())

_SPECS = {spec.name: spec for spec in TABLES}

# Tables commit concurrently. Without this lock, a view could end up bound to a stale snapshot.
_BINDING_LOCK = Lock()


class Warehouse:
    """A set of tables, each stored at `root/<name>` unless `locations` overrides its path.

    The object caches no data, so every job starts from persisted state alone.
    """

    def __init__(
        self, spark: SparkSession, root: str, locations: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._locations = dict(locations or {})
        self._is_attached = False

    def path(self, name: str) -> str:
        """Return the storage path for `name`."""
        return self._locations.get(name, f"{self.root}/{name}")

    def open(self, spec: TableSpec) -> Table:
        """Open a table at its latest version, whether or not it has been written yet."""
        return Table(self.spark, self.path(spec.name), spec, self._after_commit)

    def existing(self, spec: TableSpec) -> Table:
        """Open a required input table, raising MissingTableError if it does not exist."""
        table = self.open(spec)
        if not table.exists():
            raise MissingTableError(f"no table {spec.name} at {self.path(spec.name)}")
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an existing table."""
        return self.existing(spec).read()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Save a report as a table, replacing any previous contents, and return the stored rows."""
        table = self.open(TableSpec(name, df.schema))
        table.replace(df, notes={"schema": df.schema.jsonValue()})
        return table.read()

    def load(self, name: str) -> DataFrame:
        """Read the report last saved under `name`."""
        schema_json = self.existing(TableSpec(name, StructType())).note("schema")
        return self.read(TableSpec(name, StructType.fromJson(schema_json)))

    def publish_view(
        self, name: str, query: str, inputs: Iterable[TableSpec]
    ) -> DataFrame:
        """Persist a view definition, register it as a temp view, and return its rows.

        The query references each input table in braces. Every later commit to an input refreshes
        the view in the committing session, so SQL queries against the view stay up to date.
        """
        view = {
            "sql": query,
            "inputs": {s.name: self._locations.get(s.name) for s in inputs},
        }
        views_table = self.open(_VIEWS)
        if (stored_views := views_table.note(_VIEWS.name, {})).get(name) != view:
            views_table.commit({}, notes={_VIEWS.name: stored_views | {name: view}})
        return self._bind(name, view)

    def attach(self) -> "Warehouse":
        """Register the current version of every stored table and view as a temp view.

        Commits through this object refresh them. Call again to pick up other processes' commits.
        """
        self._is_attached = True
        for table in map(self.open, TABLES):
            if table.exists():
                table.read().createOrReplaceTempView(table.spec.name)
        for name, view in self._views().items():
            self._bind(name, view)
        return self

    def _views(self) -> dict[str, dict]:
        return self.open(_VIEWS).note(_VIEWS.name, {})

    def _after_commit(self, table: Table) -> None:
        if table.spec.name not in _SPECS:
            return
        if self._is_attached:
            table.read().createOrReplaceTempView(table.spec.name)
        for name, view in self._views().items():
            if table.spec.name in view["inputs"]:
                self._bind(name, view)

    def _bind(self, name: str, view: dict) -> DataFrame:
        with _BINDING_LOCK:
            input_dfs = {
                table_name: Table(
                    self.spark, location or self.path(table_name), _SPECS[table_name]
                ).read()
                for table_name, location in view["inputs"].items()
            }
            df = self.spark.sql(view["sql"], **input_dfs)
            df.createOrReplaceTempView(name)
        return df
