"""wardhouse: a dimensional warehouse for clinical encounter data on Spark.

The package turns normalized patient, provider, encounter, diagnosis,
procedure and billing tables into a star schema, keeps that star current
with full and incremental loads, checks its integrity and answers the
operational reports (monthly volumes, diagnosis/procedure pairs,
readmissions, revenue) as DataFrame and Structured Streaming jobs.

Layout:
    sources    declared schemas, typed reads, versioned writes, ingestion
    functions  column expressions (date keys, ages, rates, text rendering)
    operators  generic relational building blocks (keys, dedupe, as-of lookup)
    plans      the warehouse jobs: dimensions, facts, reports, checks, refresh
    streaming  file-stream versions of the refresh jobs
"""

__version__ = "0.1.0"
