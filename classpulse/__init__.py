"""classpulse: school-operations analytics on Spark.

Daily snapshot tables of a multi-branch language school (CRM deals and tasks,
students, attendance, grades, receivables, class diaries, enrolment-movement
reports) are loaded, kept consistent with idempotent slice writes and scoped
merges, and turned into management reports with the DataFrame API.

Layout:
    functions/  Column expressions (stage codes, rounding, text cleaning, dates)
    sources/    table readers, declared schemas, landed-input readers
    operators/  reusable DataFrame operators (latest row per key, as-of
                snapshot, slice replace, scoped merge, carry-forward)
    plans/      one function per report or load job, (spark, root, ...) -> DataFrame
    streaming/  Structured Streaming variants of the incremental jobs
"""
