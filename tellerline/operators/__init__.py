"""The bank's business rules as DataFrame transformations, independent of storage paths.

Operators that apply a feed produce the same result as processing it serially in ``seq`` order.
Feeds and logs have at-least-once delivery, so every operator deduplicates repeated rows.
"""
