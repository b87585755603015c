"""Writers for the event history, usage reports and CSV exports.

Every writer replaces what it owns (a run date's reports, a history path), so running a
job again with the same inputs leaves the same files.  Readers declare their schema, so
partition values such as the client ``007`` come back as text.
"""
