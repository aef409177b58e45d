"""Detect and mask personally identifiable information (PII).

`patterns` matches PII with a fixed format. A semi-Markov conditional random field (`field`) detects
free-form PII: it scores the candidate `segments` of a text and is trained on `examples`. `spans`
applies both detectors to documents.
"""
