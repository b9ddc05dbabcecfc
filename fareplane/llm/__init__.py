"""Text-corpus operators: fingerprints, language, near duplicates, tokens, quality, mixing and packing.

Each module holds one operator with its own interface (a function of
DataFrames) and the registered query, a function of (spark, tables_dir), that
applies it to the whole ``documents`` table.
"""
