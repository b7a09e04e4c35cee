"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` with declared schemas and returns its result as a DataFrame.

Modules:

* ``profiles``  -- person record enrichment (joins, projections, schema checks).
* ``messages``  -- labelled message lines (label test, split, labels, tokens).
* ``spam``      -- the Naive Bayes spam classifier (encode, split, fit, tune, save, score).
* ``words``     -- word counts over the stream lines as a table.
* ``streams``   -- the same lines read as a stream.
"""
