"""peerscore: player index building and cohort scoring as Spark DataFrame jobs.

The package rolls season statistics up to careers, merges biography, draft and
physical-test data into one player index, scores players by weighted
percentiles within position cohorts, applies curated overrides with
provenance, and reports data-quality violations as tables.

Layout:
    sources/    readers and writers (declared-schema scans, curated YAML ingest, sinks)
    functions/  column expressions (position groups, name cleaning, height parsing)
    operators/  DataFrame -> DataFrame transformations
    plans/      end-to-end jobs that read a folder of tables and return a DataFrame
    streaming/  Structured Streaming jobs over the statistics and grading feeds
"""

__version__ = "0.1.0"
