"""tracewright: process discovery on event tables and streams with Spark.

Event records (Kafka-shaped rows, replay text files or variant files) are
decoded into events, cut into logs, assembled into traces and reduced to the
ordering relations from which the classic Alpha algorithm derives one Petri
net per log.  Every step is a DataFrame transformation keyed by ``log_id``,
so one job mines any number of logs, or one very large log, in parallel.
"""

__version__ = "0.1.0"
