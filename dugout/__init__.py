"""dugout: season-by-season analytics for people and teams, written as Spark DataFrame jobs.

The package reads a set of record tables (people, teams, appearances, batting,
pitching, fielding, salaries, home games, college rows, awards, managers and
hall-of-fame ballots), curates them, and answers historical questions about
them.  Every job is a lazy DataFrame plan built from Spark's own relational
operators, so Catalyst prunes columns, pushes filters into the Parquet scan and
chooses join strategies; nothing is collected to the driver.

Layout:

* ``dugout.sources``   declared schemas, checked table reading, curated stores
* ``dugout.functions`` column helpers that fix the numeric and text semantics
* ``dugout.operators`` reusable, domain-neutral table operators
* ``dugout.plans``     the analyses and curation jobs, one function each
* ``dugout.streaming`` incremental jobs on Structured Streaming
* ``dugout.jobs``      one entry per job, taking ``(spark, data_dir)``
"""

__all__ = ["jobs"]
