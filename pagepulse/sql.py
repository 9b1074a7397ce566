"""Reference SQL of the queries, for DuckDB over the same Parquet tables.

Each ``operators/sql/NAME.sql`` states, independently of the Spark code, what the
query of that name returns; the tables are visible as views named after them
(``page_creations``, ``page_history``, ``topic_records``, ``feed_frames``,
``api_requests``). The test suite runs both and compares the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL.

    A file may use another query's result as a subquery by writing its name in
    double braces, for example ``{{api_request_validation}}``.
    """
    raw = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

    def expand(text: str) -> str:
        for name, body in raw.items():
            token = "{{" + name + "}}"
            if token in text:
                text = text.replace(token, "(" + expand(body) + ")")
        return text

    return {name: expand(body) for name, body in raw.items()}
