"""Report and cleansing plans, one module per business domain.

Plans take DataFrames and return DataFrames; they never read or write files,
so they can be composed, tested on small hand-made rows and reused by the
jobs, the report export and the stream.
"""
