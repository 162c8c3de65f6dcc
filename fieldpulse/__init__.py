"""fieldpulse: programme-monitoring analytics as composable Spark DataFrame operators.

The library turns landed indicator uploads, budgets and payments, who-does-what-where
activity, results frameworks, survey and catalogue dumps, accounts and access events
into monitoring tables: achievement and burn status, coverage gaps, data-quality
scores, personal-data and secret findings, risk scores and report content.

Layout:

- ``functions``: shared column expressions (missing tokens, numeral coercion,
  rounding, trimming) and rule tables (keywords, patterns, role grants).
- ``sources``: readers and writers for landed tables, CSV and workbook folders,
  survey pages, catalogue dumps and upload manifests.
- ``operators``: table-in, table-out computations.
- ``plans``: jobs that read a folder of tables, run operators and write results.
- ``streaming``: Structured Streaming forms of the event rules.
"""

__version__ = "0.1.0"
