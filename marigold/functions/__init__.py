"""Column-level rules: parsing, validation and normalisation of landed text."""

from marigold.functions import columns, rules

__all__ = ["columns", "rules"]
