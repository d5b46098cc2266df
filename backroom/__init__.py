"""backroom: Spark jobs for an operations back office.

Trip analytics, retail loads and reports, equipment loans, meeting-room
bookings, request logs and message topics, expressed as DataFrame
transformations that Spark plans and runs at cluster scale.

Subpackages:
  sources    readers and writers (files, JDBC, wide-column stores, topics)
  functions  column-level transforms built from Spark's own expressions
  operators  table-level operators (joins, aggregates, ordered replays)
  streaming  message codecs and Structured Streaming jobs
  plans      whole jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
