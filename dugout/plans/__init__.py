"""The analyses and curation jobs.

Every analysis is a function of a :class:`dugout.sources.TableSet` and its
parameters, returning a lazy DataFrame.  Where an analysis can be stated in
SQL, the module holds that statement beside it as a ``*_SQL`` constant, for
checking the DataFrame plan against an independent engine.
"""
