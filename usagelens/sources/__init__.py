"""Readers: the event table, raw minute files, CSV snapshots and folder listings."""
