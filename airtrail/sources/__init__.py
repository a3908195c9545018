"""Readers, landing jobs and catalog publishing."""
