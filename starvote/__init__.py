"""starvote: a Spark-native warehouse for song-contest voting data.

The library checks normalized voting tables against their key and domain
rules, loads them into a star schema of dimensions and pre-aggregated facts,
reports on voters, home-county support and vote income, and reshapes the
totals into map-valued wide rows and linked JSON documents.  Every step is a
DataFrame transformation, so Catalyst plans it and Spark runs it across the
cluster; no rows pass through the Python driver.

Layout:

- ``sources``: reading the voting tables, JDBC extraction, snapshot stores
  and sinks.
- ``functions``: column expressions (tariffs, strict text parsing, document
  ids and typed JSON fields).
- ``operators``: generic DataFrame operators (integrity checks, table
  mutations, joins, map and array folding, keyed upserts).
- ``plans``: the voting jobs built from those operators (checks, the star
  load, reports, serving stores, document queries, gateway ingest).
- ``streaming``: Structured Streaming jobs over the gateway feed.
"""

__version__ = "0.1.0"

DEFAULT_YEARS = (2021, 2023)
