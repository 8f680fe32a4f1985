"""Operators that prepare a document corpus for training language models.

All per-document operators follow the same contract. Each input row produces one output row, including duplicates.
Input columns pass through unless an output column of the same name overwrites them. Null text is treated as an empty
string, long texts are never truncated, and an empty input gives an empty output.
"""
