"""Text corpus preprocessing for LLM training: filtering, deduplication, redaction, source mixing and tokenization.

Nothing else in the library depends on this package. Operators that add columns overwrite input columns with
the same name and preserve all others.
"""

from fareline.operators.frames import register_module_by_value

register_module_by_value(__name__)
