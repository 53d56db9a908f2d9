"""Readers, writers and storage layouts for raw data deliveries, panels, dataset versions and model bundles."""
