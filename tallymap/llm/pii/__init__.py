"""PII detection using candidate generation and gradient boosting.

Strict patterns find spans that are always redacted (``patterns``). High-recall generators propose many more, which
may overlap (``candidates``). Boosted trees (``boosting``) score those on format and context, and calibrated thresholds
select the ones to redact (``detector``). ``made_up`` supplies synthetic training texts when no annotated data exists.
"""
