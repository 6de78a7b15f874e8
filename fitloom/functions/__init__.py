"""Functions that build row-level ``Column`` expressions."""
