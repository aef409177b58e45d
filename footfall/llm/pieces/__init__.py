"""SentencePiece encoding and decoding, with large documents distributed across tasks.

`vocabulary` loads a model, `lattice` finds the best segmentation of a text, `transfer` computes a
max-plus transfer matrix per chunk, and `codec` is the Spark job.
"""
