"""Word-level and byte-level deduplication of passages that occur earlier in the corpus.

`blocks` partitions the corpus so that identical passages land in the same block. `lempel_ziv` and
`suffix_array` each use a different index to find them within a block.
"""
