"""Building blocks of the expected-rows SQL that states what the jobs compute.

The expected-rows SQL is plain SQL over the landed tables (registered as views under their own
names) and is used to test the Spark jobs against an independent engine. Each job module keeps
its statements as top-level constants next to the job; this module only holds the shared parts.
"""

from __future__ import annotations

from lapstream.entities import ENTITIES, entity


def cols(names) -> str:
    return ", ".join(names)


def silver_select(name: str) -> str:
    """Distinct business tuples of a bronze table whose required columns are all present."""
    e = entity(name)
    present = " AND ".join(f"{c} IS NOT NULL" for c in e.required)
    return f"SELECT DISTINCT {cols(e.business_columns)} FROM {e.name} WHERE {present}"


def silver_with(*names: str) -> str:
    """A WITH clause defining ``silver_<name>`` for each entity."""
    return "WITH " + ", ".join(f"silver_{n} AS ({silver_select(n)})" for n in names)


def staging_select(name: str, source: str | None = None) -> str:
    """The staging projection over ``source`` (silver of the entity by default)."""
    e = entity(name)
    parts = [
        f"CAST(NULLIF({c.source}, '') AS TIMESTAMP) AS {c.name}" if c.wall_time
        else (c.name if c.name == c.source else f"{c.source} AS {c.name}")
        for c in e.staging
    ]
    return f"SELECT {cols(parts)} FROM {source or f'silver_{e.name}'}"


def counted_responses_with() -> str:
    """``counted``: per (endpoint, query) the 200 response with the highest attempt, then the
    latest fetch; ``records``: elements of counted bodies that are JSON arrays, 1-based."""
    return """WITH counted AS (
  SELECT * FROM api_responses WHERE http_status = 200
  QUALIFY row_number() OVER (
    PARTITION BY endpoint, query ORDER BY attempt DESC, fetched_at DESC, landed_path DESC) = 1
), bodies AS (
  SELECT *, CASE WHEN json_valid(body) THEN
    CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS elements
  FROM counted
), records AS (
  SELECT endpoint, query, session_key, year, unnest(elements) AS record FROM bodies
), listed AS (
  SELECT DISTINCT year, TRY_CAST(json_extract_string(record, '$.session_key') AS INTEGER) AS session_key
  FROM records WHERE endpoint = 'sessions' AND year IN (2023, 2024, 2025)
)"""


ALL = tuple(ENTITIES)
