"""The staging layer: one flat, typed table per resource type.

Missing or unparseable values become null and the row is kept. Text is never trimmed or normalised, and referential
integrity is not enforced. Every row also includes the `loaded_at` of its source resource version.
"""
