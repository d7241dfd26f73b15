"""authlens: login-event preparation and analytics for risk-based authentication on Spark.

The library turns login attempts (landed CSV datasets, raw CSV export lines, HTTP pages of
JSON, or topic messages) into typed 12-column feature rows, sets malformed input aside with
a reason, keeps the table of each user's latest login per hour of day, and computes the
reports and detections a security team runs over that data, in batch or as Structured
Streaming jobs.

Subpackages:
    functions  Column -> Column building blocks (IP parsing, id/timestamp checks, JSON codec)
    sources    readers for the login tables, CSV lines, pages and the topic
    operators  DataFrame -> DataFrame building blocks (features, latest-per-key, sequences,
               connected components, sketches, indexing, models)
    plans      batch jobs built from the above
    streaming  Structured Streaming jobs
"""

__version__ = "0.1.0"
