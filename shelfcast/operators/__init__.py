"""DataFrame-to-DataFrame transformations.

Operators expect input as returned by :func:`shelfcast.sources.schema.conform_to_schema`: columns
are typed, and every missing numeric value is null.
"""
