"""ratelens: exchange-rate analytics on Spark.

Landed HTML archive pages become typed tables of daily quotes and country
currencies; stored tables are kept current with keyed upserts; each country's
currency is measured against a baseline date; and comparisons come back as long
series or date-by-country matrices. Every step is a DataFrame transformation, so
Catalyst plans it and the work spreads over the cluster's partitions.

Layout:

* ``functions``  - column expressions: HTML cell cutting, number and date parsing,
  date windows and archive urls.
* ``sources``    - landed tables with fixed schemas and the versioned table store.
* ``operators``  - DataFrame -> DataFrame building blocks (extraction, merges,
  baselines, comparisons, request checks, reports).
* ``plans``      - end-to-end jobs that read a folder of landed tables.
* ``streaming``  - the same jobs driven by Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
