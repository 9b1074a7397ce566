"""The analytics: ``DataFrame -> DataFrame`` functions with the alert rules'
thresholds as defaults. None of them creates a session, reads a clock or collects."""
