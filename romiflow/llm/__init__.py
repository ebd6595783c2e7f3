"""Training-corpus preparation on Spark: filtering, deduplication, decontamination, packing and formatting.

Every operator takes DataFrames and returns DataFrames; `queries` binds them to a
folder of tables. Nothing outside this subpackage imports it.
"""
