"""riskfeat: credit-risk feature engineering, profiling and modelling on Spark.

The package turns a lender's relational data (applicants, bureau loans,
earlier applications and their monthly histories) into one feature row per
applicant, profiles and cleans the inputs, and trains, tunes, explains and
calibrates binary classifiers, all as DataFrame and MLlib jobs.

Layout:
    sources/    reading tables, the column dictionary, writing outputs
    functions/  column-level helpers: type selection, names, hashing
    operators/  schema-generic DataFrame operators (roll-ups, ranks, profiles, metrics)
    models/     fitted preprocessing stages, learners, search and attribution
    plans/      credit-specific jobs built from the operators
    streaming/  incremental versions of the roll-ups on Structured Streaming
"""

__version__ = "0.1.0"
