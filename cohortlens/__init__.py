"""Cohort analytics on yearly health-insurance beneficiary tables, built on Spark.

The package turns beneficiary summary tables (one row per enrolled person and
year, with coverage months, yearly amounts and twelve chronic-condition flags)
into cohort reports: cost gaps between groups, comorbidity rates, spending
shares by state, exact and approximate median ages, data-quality profiles and
their streaming and per-year forms.

Layout:

* ``cohortlens.schema``     - the table schema, condition names and argument checks
* ``cohortlens.functions``  - Column expressions (ages, exact rounding, labels)
* ``cohortlens.sources``    - Parquet, JDBC and yearly loads, stream sources
* ``cohortlens.operators``  - reusable DataFrame steps (cohorts, histograms,
                              per-condition unpivots, quality checks, merges)
* ``cohortlens.plans``      - the reports, each a DataFrame -> DataFrame job
* ``cohortlens.streaming``  - the reports kept up to date over a stream
* ``cohortlens.jobs``       - one entry point per report: (spark, data folder, parameters)
* ``python -m cohortlens``  - run any job from the command line
"""

__version__ = "0.1.0"
