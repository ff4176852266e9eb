"""Batch jobs on the revision feed, which contains the publisher's corrections between releases."""
