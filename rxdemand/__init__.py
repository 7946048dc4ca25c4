"""Pharmacy demand analytics on Spark.

The package cleans medication sales, derives calendar, seasonal and history
features, measures what drives sales, trains and compares demand models,
forecasts demand per pharmacy and drug, validates and scores prediction
requests, and turns forecasts into restock plans.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code runs on a laptop and on a cluster.

Layout:

* ``sources``   - readers and writers (sales exports, request bodies, reports, models)
* ``functions`` - column-level helpers and domain constants
* ``operators`` - table operators (cleaning, features, series, drivers, requests,
                  rules, restock, metrics, models)
* ``plans``     - jobs binding stored tables to operators, one per report
* ``streaming`` - incremental versions of the request and log jobs
"""

__version__ = "0.1.0"
