"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark jobs.

A file whose first line is ``-- over: layers`` continues the WITH list of ``layers.sql``
(silver, quarantine, the dimensions and the fact) and is composed with it; ``-- over: layers,
lines`` also adds ``lines.sql`` (fact lines with every dimension attribute, left-joined, as the
measures see them). ``-- over: ranked rows`` continues ``ranked_rows.sql``, all delivered rows in the order of merging. Other files read only the raw tables.
"""

from __future__ import annotations

from importlib import resources

LAYERS_MARKER = "-- over: layers"
LINES_MARKER = "-- over: layers, lines"
BATCH_MARKER = "-- over: batch layers"
RANKED_MARKER = "-- over: ranked rows"


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name not in ("layers.sql", "lines.sql", "batch_versions.sql", "ranked_rows.sql")
    )


def reference_sql_text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def batch_layers() -> str:
    """The layers over current versions (bulk export plus delivered batches) instead of the raw rows."""
    layers = reference_sql_text("layers")
    start = layers.index("dedup AS (")
    end = layers.index("typed AS (")
    return reference_sql_text("batch_versions") + "dedup AS (SELECT * FROM versions),\n" + layers[end:]


def reference_sql(name: str) -> str:
    body = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    if body.startswith(BATCH_MARKER):
        return batch_layers() + "\n" + body
    if body.startswith(RANKED_MARKER):
        return reference_sql_text("ranked_rows") + "\n" + body
    if body.startswith(LINES_MARKER):
        return reference_sql_text("layers") + "\n" + reference_sql_text("lines") + "\n" + body
    if body.startswith(LAYERS_MARKER):
        return resources.files(__package__).joinpath("layers.sql").read_text() + "\n" + body
    return body
