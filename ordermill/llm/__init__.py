"""Training-data operators: deduplication, extraction, classification, filtering, mixing.

Nothing outside this subpackage imports it. Each module holds one operator with its own
interface; `queries` applies them to the corpus tables.
"""
