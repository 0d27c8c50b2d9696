"""Monthly CSV feeds from a drop folder: ingestion, audits, JSON reports, archiving and notifications."""
