"""PII detection and redaction using only native column expressions, with no Python UDFs and no shuffle.

`candidates` generates overlapping spans, `features` extracts their features, `training` fits boosted trees and
their thresholds on labeled texts such as those in `examples`, and `detector` selects and redacts spans.
"""
