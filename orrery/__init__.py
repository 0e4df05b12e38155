"""orrery: a star-schema sales warehouse built on Apache Spark.

Subpackages: ``functions`` (column expressions), ``sources`` (landed
sources, file readers and writers), ``operators`` (region matching,
dimensions, load rules, reports, analyses, quality checks, profiles),
``plans`` (the lazily built star, the stored warehouse and one job per
report) and ``streaming`` (the landing-folder stream).
"""
