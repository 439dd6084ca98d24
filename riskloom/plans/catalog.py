"""Discovery of built-in jobs and lookup of the SQL that defines their expected results."""

import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from importlib.resources.abc import Traversable
from inspect import getmembers, isfunction, signature
from pkgutil import walk_packages

from pyspark.sql import DataFrame

from riskloom import plans
from riskloom.plans import inputs

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return this package's jobs, keyed by name.

    A job is a public function outside `inputs` whose first parameters are `spark` and `data_dir`.
    """
    modules = [
        import_module(info.name)
        for info in walk_packages(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in modules
        if module is not inputs
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_expected_sql(job: Job) -> str | None:
    """Return the DuckDB query for a job's expected result, or None if it has no SQL file.

    The query runs against views named after the tables. It may also reference the cleaned inputs
    in `shared_inputs.sql` and the results of jobs declared in its `-- uses:` comments.
    """
    package, _, _ = job.__module__.rpartition(".")
    if not _get_sql_file(package, job.__name__).is_file():
        return None
    shared_sql = _get_sql_file(plans.__name__, "shared_inputs").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM ({_build_sql_statement(package, job.__name__)})"


def _build_sql_statement(package: str, name: str) -> str:
    sql = _get_sql_file(package, name).read_text(encoding="utf-8")
    dependencies = re.findall(r"^-- uses: (\w+)$", sql, flags=re.MULTILINE)
    ctes = ", ".join(
        f"{job} AS ({_build_sql_statement(plans.__name__, job)})"
        for job in dependencies
    )
    return f"WITH {ctes} SELECT * FROM ({sql})" if dependencies else sql


def _get_sql_file(package: str, name: str) -> Traversable:
    return files(package).joinpath("sql", f"{name}.sql")
