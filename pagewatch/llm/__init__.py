"""Operators that prepare text for language-model training: scoring, rules,
near-duplicate joins, personal data, mixing, packing, chat formatting, page
extraction, web archives and exact vector search."""
