"""Column expressions shared by the operators. All are built-in Spark expressions, so they stay in codegen."""

from orrery.functions.hashing import seeded_hash
from orrery.functions.numbers import is_number, to_double
from orrery.functions.text import space_words, whitespace_words
from orrery.functions.vectors import (feature_columns, invalid_reason, is_valid_vector, sq_dist_to)

__all__ = [
    "seeded_hash", "is_number", "to_double", "space_words", "whitespace_words", "feature_columns",
    "invalid_reason", "is_valid_vector", "sq_dist_to",
]
