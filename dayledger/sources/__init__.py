"""Readers that normalize CSV folders, file content tables and log tables to a common schema."""
