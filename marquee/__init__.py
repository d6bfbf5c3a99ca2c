"""marquee: a PySpark lakehouse for a movie-ratings catalogue and its event streams.

Subpackages: ``sources`` (lake tables, landing CSV lines, operational
databases), ``operators`` (column rules, keyed de-duplication and merges,
expectation suites), ``functions`` (time, text, price-tick and JSON helpers),
``plans`` (models, analytics, the lakehouse flow, database jobs, ad-hoc SQL),
``streaming`` (stream sources and sinks, delivery, stateful stream jobs) and
``runs`` (one ``run_<name>(spark, root)`` function per job).
"""
