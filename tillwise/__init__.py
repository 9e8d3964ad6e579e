"""tillwise: retail analytics on Spark DataFrames.

The library cleans a shop's customer register, product catalogue and sales
feed, then reports on products, customers, stock risk, revenue growth,
recency/frequency/monetary (RFM) segments, cohorts and headline figures.
Every job is a function from DataFrames to a DataFrame, expressed with
built-in Spark operators so that Catalyst plans it and the work spreads
over a cluster.

Subpackages:

* ``functions``  column expressions: strict date parsing, exact rounding.
* ``sources``    reading the raw tables and CSV exports, writing tables.
* ``operators``  cleaning steps and the reports.
* ``plans``      whole jobs and entry points that start from a table folder.
* ``streaming``  Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
