"""tiplens: trip and tipping analytics on Spark.

Reads city trip records from Parquet, cleans and labels them, derives calendar,
rush-hour and tip-percentage features, and answers "what drives tips" with
lazy DataFrame jobs built from native Spark expressions.

Subpackages:

* ``functions``  - Column -> Column helpers (labels, clock and ratio maths)
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, enrichment,
  summaries, sampling, distributions, models)
* ``sources``    - declared schemas, readers and sinks
* ``plans``      - complete jobs that read a folder of tables and return results
* ``streaming``  - Structured Streaming versions of the preparation jobs
"""

__version__ = "0.1.0"
