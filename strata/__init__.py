"""strata: a layered (Bronze, Silver, Gold) sales warehouse built on Spark DataFrames.

Raw CRM and ERP extracts are loaded into Bronze tables with declared schemas,
cleaned and conformed into Silver tables, and published as a star schema of
two dimensions and one fact in Gold. Data-quality checks, verification queries,
analytical reports, incremental merges and streaming loads are built on top.

Subpackages:
    sources    feed specifications, feed readers and the layered table store
    functions  column-level cleansing rules (Column -> Column)
    operators  DataFrame-level building blocks (latest row, validity ranges,
               dense distributed numbering, size-checked joins, sketches)
    plans      the warehouse itself: Silver, Gold, quality, reports, models
    streaming  Structured Streaming loads of the sales feed
    jobs       every warehouse job as a function of (spark, feeds_dir)
"""

__version__ = "0.1.0"
