"""Column expressions shared by the operators."""

from seqstats.functions.numbers import double_text, float_text, strict_int
from seqstats.functions.tokens import clean_items, fields, strip_control, words

__all__ = ["clean_items", "double_text", "fields", "float_text", "strict_int", "strip_control", "words"]
