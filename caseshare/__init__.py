"""caseshare: demographic representation of case records against a census population, on Spark.

For each of twelve sex-by-race groups the library compares a group's share of adult case
records with its share of the 2019 census population aged 15 and over, by nation, state
and county. Every step is a DataFrame transformation, so the same code runs on a laptop
and on a cluster reading the full national line list.

Sub-packages:

* ``sources``   -- typed readers and writers for the case line list, the census estimate
  file, exported county profiles and the county covariate tables.
* ``functions`` -- column expressions: county keys, group keys, labels, chi-square tails.
* ``operators`` -- reusable DataFrame steps: filters, aggregates, reshapes, numbering,
  grouped chi-square tests.
* ``plans``     -- the analyses: population profile, comparison tables, gaps, tests,
  chart tables, covariate profiles and data-quality reports.
* ``streaming`` -- incremental versions that keep counts current as case rows arrive.
* ``jobs``      -- one entry point per analysis, reading the tables from a folder;
  ``python -m caseshare`` lists and runs them from the command line.
"""

__version__ = "0.1.0"
