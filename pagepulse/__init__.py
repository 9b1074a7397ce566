"""pagepulse: analytics over a feed of page-creation events, written as Spark jobs.

The package turns raw feed frames and event-topic records into typed page events,
keeps the keyed page tables current, raises breaking-news, bot and spam alerts,
tracks per-domain activity, builds hourly reports and editor profiles, and answers
the read API's lookups in bulk. Every analytic is a ``DataFrame -> DataFrame``
function, so the same definition serves tables and Structured Streaming.

Layout:

* ``functions``  column expressions shared by the operators (rounding, time
  parsing, window assignment, text helpers).
* ``sources``    readers and decoders: feed frames, topic records, stored tables,
  arrival-ordered replays.
* ``operators``  the analytics themselves.
* ``plans``      jobs that read tables, run operators and write results.
* ``streaming``  Structured Streaming queries and their sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
