"""Run the jobs' reference SQL queries in DuckDB."""

import re
from pathlib import Path

import duckdb

from bitacora import jobs
from tests.support.landed import COLUMNS

_SQL_FOLDER = Path(jobs.__file__).parent / "sql"
REFERENCE_QUERIES = {
    path.stem: path.read_text(encoding="utf-8") for path in _SQL_FOLDER.glob("*/*.sql")
}


class SqlReference:
    """Runs reference queries against the landing tables in one directory."""

    def __init__(self, data_dir):
        self._database = duckdb.connect()
        self._database.execute((_SQL_FOLDER / "macros.sql").read_text(encoding="utf-8"))
        for table in COLUMNS:
            self._database.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )

    def _compute(self, name):
        for dependency in (
            set(re.findall(r"(?:FROM|JOIN)\s+(\w+)", REFERENCE_QUERIES[name]))
            & REFERENCE_QUERIES.keys()
        ):
            self._compute(dependency)
        self._database.execute(
            f"CREATE TABLE IF NOT EXISTS {name} AS\n{REFERENCE_QUERIES[name]}"
        )

    def table(self, name):
        """Return the named query's result as an Arrow table."""
        self._compute(name)
        return self._database.sql(f"FROM {name}").to_arrow_table()

    def records(self, name):
        """Return the named query's result as a list of dicts."""
        return self.table(name).to_pylist()
