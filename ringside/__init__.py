"""ringside: a Spark-native toolkit that turns stored web pages and scraped
tables about combat-sports events into clean, linked, analysis-ready datasets.

Sub-packages:

* ``sources``   - reading the raw tables, page snapshots and file round trips
* ``functions`` - column expressions that standardise dates, counts, clock
  times, places and names
* ``operators`` - DataFrame -> DataFrame building blocks (HTML extraction,
  row repair, section labelling, any-key linkage, profiling, periods, graphs)
* ``plans``     - the datasets themselves, composed from the operators
* ``streaming`` - Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
