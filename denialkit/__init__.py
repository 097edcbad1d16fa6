"""denialkit: Spark jobs for physician claim-denial panels and staggered event studies.

The package turns carrier claim headers and service lines into provider-year
denial panels, places providers into contractor areas through a ZIP crosswalk,
checks and profiles the resulting tables, and estimates claim-weighted two-way
fixed-effects event studies with state-clustered standard errors.

Layout:
    sources    reading and writing tables (Parquet, CSV, the stored panel)
    functions  column expressions and small numeric helpers
    operators  DataFrame-to-DataFrame building blocks
    plans      end-to-end compositions of operators
    streaming  Structured Streaming maintenance of the panels
    jobs       runnable jobs taking (spark, data_dir)
"""

__version__ = "0.1.0"
