"""Operations of a training-data pipeline: deduplication, scoring, packing, mixing, search and sharding.

Every operator takes a DataFrame and returns one.  ``jobs`` applies each of them to the stored tables.
"""
