"""lapstream: a Spark pipeline for motor-racing timing data.

Timing records arrive as JSON messages on one topic per entity. The pipeline lands them in
append-only bronze tables with message lineage (Structured Streaming), rebuilds deduplicated
silver tables and quarantines incomplete records, runs range checks, builds staging views and a
small star schema (two dimensions, two facts), and exports silver to a warehouse. It can also
backfill topics from landed API responses and replay a session's events as a disturbed feed to
test that the pipeline is indifferent to late and repeated messages.

Subpackages:

- ``functions``: column expressions (JSON payloads, time text, repeatable random draws).
- ``sources``: tables, topics and landed API responses.
- ``operators``: DataFrame-to-DataFrame building blocks (decode, refine, quality, timeline, ...).
- ``plans``: the batch jobs that compose operators into tables (silver, staging, marts, export).
- ``streaming``: the streaming ingest into bronze and the replay run.
"""

from lapstream.entities import ENTITIES, TIMED_ENTITIES, Entity, entity

__all__ = ["ENTITIES", "TIMED_ENTITIES", "Entity", "entity"]
