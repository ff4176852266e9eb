"""Estimates and models fitted on the county panel."""
