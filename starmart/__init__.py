"""starmart: a Spark-native dimensional warehouse for travel bookings.

The package lands operational booking tables, stages and types them, and
builds a star schema on top: a generated calendar, type 1 reference
dimensions, a type 2 (versioned) customer dimension, incrementally loaded
booking facts and daily summaries. Every step is a DataFrame function, so
Catalyst plans the whole chain and the work scales with the cluster.

Layout:

* ``functions``  column expressions (hash keys, calendar parts, money maths)
* ``sources``    reading, merging and landing the source extracts
* ``operators``  the warehouse models and data-quality checks as DataFrame
                 functions
* ``plans``      jobs that chain operators over a source folder and a table
                 store (full build, daily refresh, reports)
* ``streaming``  Structured Streaming versions of the landing and merge jobs
"""

__version__ = "0.1.0"
