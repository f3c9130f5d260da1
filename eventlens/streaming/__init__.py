"""Structured Streaming jobs: the event table, live reports and the query audit, kept up
to date as files arrive, each restartable from its checkpoint without losing or
doubling a row."""
