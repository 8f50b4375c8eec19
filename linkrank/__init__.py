"""Link analysis of wiki dumps on Apache Spark.

The package turns wiki XML dumps into a link graph and ranks every title with a
damped, fixed-count iteration. Each step is a DataFrame-in, DataFrame-out
function built from Spark's own expressions, so Catalyst plans the whole run and
it scales from a laptop to a cluster without code changes.

Subpackages:

* ``sources``   - framing dump files into page records, XML parsing, stored text files
* ``functions`` - column expressions: link extraction, normalisation, text parsing
* ``operators`` - graph building, the rank iteration, reports, positions, text sinks
* ``plans``     - end-to-end jobs and graph statistics over named tables
* ``streaming`` - the revision feed: exactly-once landing, upserts, graph merges
"""

__version__ = "0.1.0"
