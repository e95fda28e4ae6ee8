"""tidewater: batch and streaming data jobs written on the Spark DataFrame API.

The package turns raw shop, retail, auction, bank, staff and member-message
tables into typed tables and reports.  Every job is a lazy Spark plan: the
optimizer prunes columns, pushes filters into the Parquet scan and plans the
shuffles, so the same code runs on a laptop and on a cluster.

Layout:
    session     -- session settings and the shared scratch folder
    sources     -- table, file and catalog readers and writers
    functions   -- Column expressions (money sums, title case, lenient parsing)
    operators   -- reusable DataFrame operators (relational helpers,
                   order-preserving dedup, scalable global windows, upserts)
    plans       -- report and cleansing plans per business domain
    etl         -- small file-to-table loads and resumable batch upserts
    streaming   -- Structured Streaming ingestion of member messages
    jobs        -- one function per named job, taking (spark, tables_root)
    cli         -- command-line runner for the named jobs
"""

__version__ = "0.1.0"
