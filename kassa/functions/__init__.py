"""Column expressions shared by the operators."""

from kassa.functions.codes import OUT_OF_SCOPE_PREFIXES, has_prefix, in_scope, plain_number
from kassa.functions.text import format_itemset, format_rule, format_sequence

__all__ = [
    "OUT_OF_SCOPE_PREFIXES",
    "has_prefix",
    "in_scope",
    "plain_number",
    "format_itemset",
    "format_rule",
    "format_sequence",
]
