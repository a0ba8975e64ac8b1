"""cinemetric: Spark jobs for movie catalogues, listings, reviews and broker feeds.

The package is organised by role:

* ``sources``   - readers that turn landed text (CSV lines, JSON messages, result
  folders) into typed DataFrames, plus their quarantine outputs.
* ``functions`` - column expressions shared by every job (list parsing, dates,
  genre lookup, hashing for reproducible sampling).
* ``operators`` - ``DataFrame -> DataFrame`` analytics (aggregations, rankings,
  graph algorithms, scoring).
* ``plans``     - end-to-end jobs over a folder of landed tables, plus the
  writers that publish results.
* ``streaming`` - Structured Streaming versions of the running counts, the
  windowed counts and the scoring job.
"""

__version__ = "0.1.0"
