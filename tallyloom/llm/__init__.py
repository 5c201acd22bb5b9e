"""Operators for preparing language-model training data: extraction, filtering, similarity joins,
scoring and packing. Each module holds one operator; ``queries`` applies them to whole tables."""
